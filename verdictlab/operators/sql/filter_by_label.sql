SELECT _id.oid AS oid, post_id, header, content, created_at
FROM extracted_posts WHERE label = 'EVERYONE SUCKS'
