WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT store_id, item_id, date, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek FROM p
