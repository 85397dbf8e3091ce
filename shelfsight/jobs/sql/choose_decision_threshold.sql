WITH tried AS (
  SELECT run_name, p AS t, (SELECT count(*) FROM holdout_scores h WHERE h.run_name = s.run_name AND h.label = 1) AS positives,
         (SELECT count(*) FROM holdout_scores h WHERE h.run_name = s.run_name AND h.label = 1 AND h.p >= s.p) AS tp,
         (SELECT count(*) FROM holdout_scores h WHERE h.run_name = s.run_name AND h.p >= s.p) AS called
  FROM (SELECT DISTINCT run_name, p FROM holdout_scores) s
), ranked AS (
  SELECT *, 2.0 * tp / (called + positives) AS f1,
         row_number() OVER (PARTITION BY run_name ORDER BY tp::DOUBLE / (called + positives) DESC, t DESC) AS place
  FROM tried
), half AS (
  SELECT run_name, coalesce(2.0 * count(*) FILTER (label = 1 AND p >= 0.5)
         / nullif(count(*) FILTER (label = 1) + count(*) FILTER (p >= 0.5), 0), 0) AS f1_at_half
  FROM holdout_scores GROUP BY run_name
)
SELECT run_name, CASE WHEN positives > 0 THEN t END AS threshold,
       CASE WHEN positives > 0 THEN tp::DOUBLE / called END AS precision,
       CASE WHEN positives > 0 THEN tp::DOUBLE / positives END AS recall,
       CASE WHEN positives > 0 THEN f1 END AS f1, f1_at_half
FROM ranked JOIN half USING (run_name) WHERE place = 1
