SELECT fullname, fetched_at, http_status,
       data.children[1].data.name AS name,
       data.children[1].data.title AS title,
       data.children[1].data.link_flair_text AS flair,
       CASE WHEN data IS NULL THEN NULL ELSE len(data.children) END::INTEGER AS n_children
FROM post_info
