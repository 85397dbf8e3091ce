WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
n AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn, lead(sales) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_sales FROM p),
f AS (SELECT *,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS coded_min,
        min(stock_on_hand) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS forward_min FROM n),
lab AS (SELECT *,
        CASE WHEN coded_min IS NOT NULL AND coded_min <= coalesce(next_sales, 0) THEN 1 ELSE 0 END AS coded,
        CASE WHEN forward_min IS NOT NULL AND forward_min <= coalesce(next_sales, 0) THEN 1 ELSE 0 END AS forward FROM f)
SELECT store_id, item_id, date, CAST(coded AS INTEGER) AS label FROM lab WHERE coded IS NOT NULL
