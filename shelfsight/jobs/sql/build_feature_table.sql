WITH p AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_id, item_id, price, on_promotion, is_holiday, shipments_received, sales, stock_on_hand FROM stock_daily),
n AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS rn,
             lead(sales) OVER (PARTITION BY store_id, item_id ORDER BY date) AS next_sales FROM p),
f AS (SELECT *,
        min(CASE WHEN rn > 1 THEN stock_on_hand END) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS coded_min,
        CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS weekofyear,
        CAST(lag(sales, 1) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_1,
        CAST(lag(sales, 7) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_7,
        CAST(lag(sales, 14) OVER (PARTITION BY store_id, item_id ORDER BY date) AS DOUBLE) AS sales_lag_14,
        avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_rmean_7,
        coalesce(stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS sales_rstd_7,
        avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS sales_rmean_14,
        coalesce(stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS sales_rstd_14,
        avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sales_rmean_28,
        coalesce(stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS sales_rstd_28,
        avg(sales) OVER (PARTITION BY store_id, item_id) AS store_item_mean,
        avg(sales) OVER (PARTITION BY store_id) AS store_mean_item
      FROM n),
ft AS (SELECT date, store_id, item_id,
        coalesce(price, -1.0) AS price, coalesce(on_promotion, -1) AS on_promotion, coalesce(is_holiday, -1) AS is_holiday,
        coalesce(shipments_received, -1) AS shipments_received, coalesce(sales, -1) AS sales, coalesce(stock_on_hand, -1) AS stock_on_hand,
        CAST(CASE WHEN coded_min IS NOT NULL AND coded_min <= coalesce(next_sales, 0) THEN 1 ELSE 0 END AS INTEGER) AS label,
        dayofweek, month, weekofyear,
        coalesce(sales_lag_1, -1.0) AS sales_lag_1, coalesce(sales_lag_7, -1.0) AS sales_lag_7, coalesce(sales_lag_14, -1.0) AS sales_lag_14,
        coalesce(sales_rmean_7, -1.0) AS sales_rmean_7, sales_rstd_7, coalesce(sales_rmean_14, -1.0) AS sales_rmean_14, sales_rstd_14,
        coalesce(sales_rmean_28, -1.0) AS sales_rmean_28, sales_rstd_28,
        CASE WHEN stock_on_hand IS NULL OR sales_rmean_7 IS NULL THEN -1.0
             WHEN isfinite(stock_on_hand / (sales_rmean_7 + 0.000001)) THEN stock_on_hand / (sales_rmean_7 + 0.000001) ELSE -1.0 END AS days_of_cover,
        coalesce(store_item_mean, -1.0) AS store_item_mean, coalesce(store_mean_item, -1.0) AS store_mean_item
      FROM f)
SELECT * FROM ft
