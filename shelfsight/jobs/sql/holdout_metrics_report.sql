WITH s AS (SELECT run_name, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM holdout_scores GROUP BY run_name, p),
ranked AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY run_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp_at,
             sum(neg) OVER (PARTITION BY run_name ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp_at FROM s),
g AS (SELECT run_name, CAST(sum(pos) + sum(neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS roc_auc,
             CASE WHEN sum(pos) > 0 THEN sum(pos * CAST(tp_at AS DOUBLE) / CAST(tp_at + fp_at AS DOUBLE)) / CAST(sum(pos) AS DOUBLE) END AS pr_auc
      FROM ranked GROUP BY run_name),
c AS (SELECT run_name, count(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp,
                count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp
         FROM holdout_scores GROUP BY run_name),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r)
SELECT g.run_name, rows, positives, roc_auc, pr_auc, precision, recall, f1, tn, fp, fn, tp
FROM g JOIN f USING (run_name)
