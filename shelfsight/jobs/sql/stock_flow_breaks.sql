WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
l AS (SELECT *, lag(stock_on_hand) OVER (PARTITION BY store_id, item_id ORDER BY date) AS prev_stock, lag(date) OVER (PARTITION BY store_id, item_id ORDER BY date) AS prev_date FROM p)
SELECT store_id, item_id, date, prev_stock, shipments_received, sales, stock_on_hand,
       stock_on_hand - (prev_stock + shipments_received - sales) AS discrepancy,
       CAST(date - prev_date AS INTEGER) AS gap_days
FROM l
WHERE prev_stock IS NOT NULL AND shipments_received IS NOT NULL AND sales IS NOT NULL
  AND stock_on_hand IS NOT NULL AND stock_on_hand <> prev_stock + shipments_received - sales
