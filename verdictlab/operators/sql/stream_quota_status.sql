WITH counts AS (
  SELECT v.label, v.label_id, coalesce(s.n, 0)::BIGINT AS n
  FROM verdict_labels v LEFT JOIN {{stream_label_counts}} s ON s.label = v.label
)
SELECT label, n, n >= 100 AS met, min(n >= 100) OVER () AS all_met
FROM counts
