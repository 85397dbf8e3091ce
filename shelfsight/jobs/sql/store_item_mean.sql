WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT store_id, item_id, count(DISTINCT date) AS rows, coalesce(avg(sales), -1.0) AS store_item_mean
FROM p GROUP BY store_id, item_id
