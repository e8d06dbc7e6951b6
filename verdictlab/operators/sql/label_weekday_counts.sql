SELECT label, ((created_at // 86400 + 3) % 7)::INTEGER AS weekday, count(*)::BIGINT AS n
FROM extracted_posts
GROUP BY 1, 2
