SELECT sub_id, reason FROM (
  SELECT f.sub_id,
    CASE
      WHEN NOT coalesce(lower(f.forum) = 'wasiwrong', false) THEN 'forum'
      WHEN NOT coalesce(f.score > 10, false) THEN 'score'
      WHEN NOT coalesce(f.created_utc >= 0, false) THEN 'time'
      WHEN l.sub_id IS NULL THEN 'no_lookup'
      WHEN NOT l.has_child THEN 'no_child'
      WHEN l.flair IS NULL THEN 'no_flair'
      WHEN upper(l.flair) NOT IN (SELECT label FROM verdict_labels) THEN 'unknown_flair'
    END AS reason
  FROM {{first_captures}} f
  LEFT JOIN {{latest_lookups}} l ON l.sub_id = f.sub_id
) t
WHERE reason IS NOT NULL
