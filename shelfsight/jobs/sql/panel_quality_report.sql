WITH raw AS (SELECT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday,
                    shipments_received, sales, stock_on_hand FROM stock_daily),
d AS (SELECT DISTINCT * FROM raw),
inp AS (SELECT store_id, count(*) AS input_rows, count(DISTINCT (item_id, date)) AS keys,
               count(DISTINCT item_id) AS series, min(date) AS first_date, max(date) AS last_date
        FROM raw GROUP BY store_id),
nul AS (SELECT store_id, count(*) FILTER (WHERE price IS NULL) AS null_price,
               count(*) FILTER (WHERE sales IS NULL) AS null_sales,
               count(*) FILTER (WHERE stock_on_hand IS NULL) AS null_stock,
               count(*) FILTER (WHERE stock_on_hand < 0) AS negative_stock FROM d GROUP BY store_id),
s AS (SELECT store_id, item_id, count(DISTINCT date) AS dates, min(date) AS f, max(date) AS l
      FROM raw GROUP BY store_id, item_id),
gap AS (SELECT store_id, CAST(sum((l - f) + 1 - dates) AS BIGINT) AS gap_days FROM s GROUP BY store_id)
SELECT inp.store_id, input_rows, input_rows - keys AS repeated_rows, series, first_date, last_date,
       null_price, null_sales, null_stock, negative_stock, gap_days
FROM inp JOIN nul USING (store_id) JOIN gap USING (store_id)
