SELECT oid, post_id, label, created_at,
       list_filter(string_split(lower(header), ' ') || string_split(lower(content), ' '), lambda x: x <> '') AS tokens
FROM {{cleaned_posts}} c
