WITH s AS (SELECT run_name, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM holdout_scores GROUP BY run_name, p),
c AS (SELECT *, sum(pos) OVER (PARTITION BY run_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY run_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp FROM s)
SELECT run_name, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE)) / CAST(sum(pos) AS DOUBLE) END AS pr_auc
FROM c GROUP BY run_name
