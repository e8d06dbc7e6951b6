SELECT sub_id AS post_id, label, title AS header, coalesce(selftext, '') AS content, created_utc AS created_at
FROM {{candidates}} c
WHERE label IS NOT NULL
