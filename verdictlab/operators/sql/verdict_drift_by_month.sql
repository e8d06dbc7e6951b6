WITH p AS (SELECT strftime(to_timestamp(created_at), '%Y-%m') AS month, label FROM extracted_posts),
months AS (SELECT month, count(*) AS posts FROM p GROUP BY month)
SELECT m.month, v.label, count(p.label)::BIGINT AS n, count(p.label) / m.posts AS share,
       count(p.label) / m.posts - (SELECT count(*) FILTER (label = v.label) / count(*) FROM p) AS drift
FROM months m CROSS JOIN verdict_labels v LEFT JOIN p ON p.month = m.month AND p.label = v.label
GROUP BY m.month, m.posts, v.label
