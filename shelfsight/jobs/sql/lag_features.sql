WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT store_id, item_id, date,
       CAST(lag(sales, 1) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_1,
       CAST(lag(sales, 7) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_7,
       CAST(lag(sales, 14) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_14
FROM p
