SELECT DISTINCT store_id, item_id, date, CAST(CASE WHEN isodow(date) = 7 THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM store_demand
