SELECT f.sub_id AS post_id, upper(l.flair) AS label, l.title AS header,
       coalesce(f.selftext, '') AS content, f.created_utc AS created_at
FROM {{first_captures}} f
JOIN {{latest_lookups}} l ON l.sub_id = f.sub_id
WHERE upper(l.flair) IN (SELECT label FROM verdict_labels)
