SELECT f.sub_id, f.created_utc, f.score, f.selftext, l.flair, l.title
FROM {{first_captures}} f
LEFT JOIN {{latest_lookups}} l ON l.sub_id = f.sub_id
