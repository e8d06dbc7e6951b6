SELECT oid, post_id, label, header, content, created_at FROM (
  SELECT _id.oid AS oid, post_id, label, header, content, created_at,
         row_number() OVER (PARTITION BY post_id, label, header, content, created_at
                            ORDER BY inserted_at, _id.oid) AS rn
  FROM extracted_posts
) t
WHERE rn = 1
