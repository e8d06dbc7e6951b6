SELECT post_id, label, header, content, created_at FROM extracted_posts
UNION ALL
SELECT post_id, label, header, content, created_at FROM {{project_posts}} p
