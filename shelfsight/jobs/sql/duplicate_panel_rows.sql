SELECT store_id, item_id, CAST(date AS DATE) AS date, count(*) AS copies,
       count(DISTINCT (price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand)) = 1 AS identical
FROM stock_daily GROUP BY store_id, item_id, CAST(date AS DATE) HAVING count(*) >= 2
