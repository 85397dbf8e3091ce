WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
c AS (SELECT *, avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_rmean_7 FROM p),
cv AS (SELECT *, CASE WHEN stock_on_hand IS NULL OR sales_rmean_7 IS NULL THEN -1.0
                      WHEN isfinite(stock_on_hand / (sales_rmean_7 + 0.000001)) THEN stock_on_hand / (sales_rmean_7 + 0.000001)
                      ELSE -1.0 END AS days_of_cover FROM c)
SELECT store_id, item_id, date, days_of_cover FROM cv
