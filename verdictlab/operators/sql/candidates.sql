SELECT f.sub_id, f.created_utc, f.selftext, l.title,
       CASE WHEN upper(l.flair) IN (SELECT label FROM verdict_labels) THEN upper(l.flair) END AS label,
       (row_number() OVER (ORDER BY f.created_utc DESC, f.sub_id) - 1) // 100 + 1 AS page
FROM {{first_captures}} f
LEFT JOIN {{latest_lookups}} l ON l.sub_id = f.sub_id
WHERE lower(f.forum) = 'wasiwrong' AND f.score > 10 AND f.created_utc >= 0
