WITH batch AS (SELECT * FROM {{project_posts}} p),
latest AS (
  SELECT post_id, label, header, content, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY inserted_at DESC, _id.oid) AS rn
    FROM extracted_posts WHERE post_id IS NOT NULL
  ) t WHERE rn = 1
)
SELECT post_id, label, header, content, created_at FROM batch
UNION ALL
SELECT post_id, label, header, content, created_at FROM latest
WHERE post_id NOT IN (SELECT post_id FROM batch)
UNION ALL
SELECT post_id, label, header, content, created_at FROM extracted_posts WHERE post_id IS NULL
