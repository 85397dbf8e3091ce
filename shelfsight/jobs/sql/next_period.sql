WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily)
SELECT store_id, item_id, date, lead(stock_on_hand) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_stock, lead(sales) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_sales FROM p
