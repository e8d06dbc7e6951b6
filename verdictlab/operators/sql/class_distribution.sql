SELECT label, count(*)::BIGINT AS n FROM extracted_posts GROUP BY label
