WITH counts AS (
  SELECT v.label, coalesce(c.n, 0)::BIGINT AS n
  FROM verdict_labels v
  LEFT JOIN (SELECT label, count(*) AS n FROM extracted_posts GROUP BY label) c ON c.label = v.label
)
SELECT label, n, n >= 100 AS met, min(n >= 100) OVER () AS all_met
FROM counts
