WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT row_number() OVER (ORDER BY store_id, item_id, date) AS seq, store_id, item_id, date, price,
       on_promotion, is_holiday, shipments_received, sales, stock_on_hand
FROM p
