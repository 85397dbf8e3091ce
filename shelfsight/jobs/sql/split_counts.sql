WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
c AS (SELECT quantile_cont(CAST(date AS TIMESTAMP), 0.8) AS cutoff FROM p),
s AS (SELECT CASE WHEN CAST(date AS TIMESTAMP) <= cutoff THEN 'train' ELSE 'valid' END AS split FROM p, c),
k AS (SELECT 'train' AS split UNION ALL SELECT 'valid')
SELECT k.split, count(s.split) AS rows FROM k LEFT JOIN s ON s.split = k.split GROUP BY k.split
