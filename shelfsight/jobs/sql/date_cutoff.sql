WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT quantile_cont(CAST(date AS TIMESTAMP), 0.8) AS cutoff, count(*) AS rows FROM p
