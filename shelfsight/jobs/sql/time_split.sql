WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
c AS (SELECT quantile_cont(CAST(date AS TIMESTAMP), 0.8) AS cutoff FROM p)
SELECT store_id, item_id, date, CAST(date AS TIMESTAMP) > cutoff AS is_valid FROM p, c
