WITH c AS (
  SELECT label, ((created_at // 86400 + 3) % 7)::INTEGER AS weekday FROM extracted_posts
)
SELECT d.range::INTEGER AS weekday,
  count(c.label) FILTER (WHERE c.label = 'NOT THE A-HOLE')::BIGINT AS nta,
  count(c.label) FILTER (WHERE c.label = 'ASSHOLE')::BIGINT AS yta,
  count(c.label) FILTER (WHERE c.label = 'NO A-HOLES HERE')::BIGINT AS nah,
  count(c.label) FILTER (WHERE c.label = 'EVERYONE SUCKS')::BIGINT AS esh
FROM range(7) d LEFT JOIN c ON c.weekday = d.range
GROUP BY 1
