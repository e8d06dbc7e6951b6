WITH c AS (
  SELECT label, ((created_at // 86400 + 3) % 7)::INTEGER AS weekday, count(*) AS n
  FROM extracted_posts GROUP BY 1, 2
),
grid AS (
  SELECT d.range::INTEGER AS weekday, v.label,
         CASE v.label_id WHEN 2 THEN 0 WHEN 1 THEN 1 WHEN 0 THEN 2 ELSE 3 END AS stack
  FROM range(7) d, verdict_labels v
),
filled AS (
  SELECT g.weekday, g.label, g.stack, coalesce(c.n, 0)::BIGINT AS n
  FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.label = g.label
)
SELECT weekday, label, n,
       coalesce(sum(n) OVER (PARTITION BY weekday ORDER BY stack ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset"
FROM filled
