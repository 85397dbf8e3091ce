WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT store_id, item_id, date,
       avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_rmean_7,
       avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sales_rmean_14,
       avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sales_rmean_28
FROM p
