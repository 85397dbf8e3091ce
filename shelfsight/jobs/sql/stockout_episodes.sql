WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
q AS (SELECT store_id, item_id, date, coalesce(stock_on_hand <= 0, false) AS is_out,
             row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn FROM p),
o AS (SELECT *, rn - row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS grp FROM q WHERE is_out)
SELECT store_id, item_id, min(date) AS start_date, max(date) AS end_date, count(*) AS rows
FROM o GROUP BY store_id, item_id, grp
