WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
n AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn, lead(sales) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_sales,
             lead(stock_on_hand) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_stock FROM p),
m AS (SELECT next_sales, next_stock AS m1,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS m3,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS m7,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 FOLLOWING) AS m14,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 26 PRECEDING AND 1 FOLLOWING) AS m28
      FROM n),
h AS (SELECT 1 AS horizon, m1 AS m, next_sales FROM m UNION ALL SELECT 3, m3, next_sales FROM m
      UNION ALL SELECT 7, m7, next_sales FROM m UNION ALL SELECT 14, m14, next_sales FROM m
      UNION ALL SELECT 28, m28, next_sales FROM m)
SELECT CAST(horizon AS INTEGER) AS horizon, count(*) AS rows,
       count(*) FILTER (WHERE m IS NOT NULL AND m <= coalesce(next_sales, 0)) AS positives,
       count(*) FILTER (WHERE m IS NOT NULL AND m <= coalesce(next_sales, 0)) / count(*) AS positive_rate
FROM h GROUP BY horizon
