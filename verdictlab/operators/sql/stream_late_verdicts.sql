SELECT f.sub_id AS post_id, v.label, v.title AS header, coalesce(f.selftext, '') AS content, f.created_utc AS created_at
FROM {{first_captures}} f
JOIN (
  SELECT substr(fullname, 4) AS sub_id,
         upper(data.children[1].data.link_flair_text) AS label,
         data.children[1].data.title AS title,
         row_number() OVER (PARTITION BY fullname ORDER BY fetched_at) AS rn
  FROM post_info
  WHERE http_status = 200 AND starts_with(fullname, 't3_')
    AND upper(data.children[1].data.link_flair_text) IN (SELECT label FROM verdict_labels)
) v ON v.sub_id = f.sub_id AND v.rn = 1
WHERE lower(f.forum) = 'wasiwrong' AND f.score > 10
