SELECT date, store_id, item_id,
       CASE WHEN price IS NULL OR isnan(price) OR isinf(price) THEN -1.0 ELSE price END AS price,
       coalesce(on_promotion, -1) AS on_promotion, coalesce(is_holiday, -1) AS is_holiday,
       coalesce(shipments_received, -1) AS shipments_received, coalesce(sales, -1) AS sales,
       coalesce(stock_on_hand, -1) AS stock_on_hand
FROM stock_daily
