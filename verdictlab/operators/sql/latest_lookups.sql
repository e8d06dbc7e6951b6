SELECT sub_id, has_child, flair, title
FROM (
  SELECT substr(fullname, 4) AS sub_id,
         coalesce(len(data.children) > 0, false) AS has_child,
         data.children[1].data.link_flair_text AS flair,
         data.children[1].data.title AS title,
         row_number() OVER (PARTITION BY fullname ORDER BY fetched_at DESC) AS rn
  FROM post_info
  WHERE http_status = 200 AND starts_with(fullname, 't3_')
) t
WHERE rn = 1
