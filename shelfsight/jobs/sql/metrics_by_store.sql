WITH s AS (SELECT run_name, store_id, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM holdout_scores GROUP BY run_name, store_id, p),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name, store_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY run_name, store_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp_at,
             sum(neg) OVER (PARTITION BY run_name, store_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp_at FROM s)
SELECT run_name, store_id, CAST(sum(pos) + sum(neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS roc_auc,
       CASE WHEN sum(pos) > 0 THEN sum(pos * CAST(tp_at AS DOUBLE) / CAST(tp_at + fp_at AS DOUBLE)) / CAST(sum(pos) AS DOUBLE) END AS pr_auc,
       CAST(coalesce(sum(neg) FILTER (WHERE p < 0.5), 0) AS BIGINT) AS tn, CAST(coalesce(sum(neg) FILTER (WHERE p >= 0.5), 0) AS BIGINT) AS fp,
       CAST(coalesce(sum(pos) FILTER (WHERE p < 0.5), 0) AS BIGINT) AS fn, CAST(coalesce(sum(pos) FILTER (WHERE p >= 0.5), 0) AS BIGINT) AS tp
FROM r GROUP BY run_name, store_id
