SELECT _id.oid AS oid, ((created_at // 86400 + 3) % 7)::INTEGER AS weekday FROM extracted_posts
