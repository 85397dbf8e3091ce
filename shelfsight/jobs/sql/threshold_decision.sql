SELECT score_id, CAST(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM holdout_scores
