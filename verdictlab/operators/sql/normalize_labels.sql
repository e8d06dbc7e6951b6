SELECT f.sub_id, upper(l.flair) AS label
FROM {{first_captures}} f
JOIN {{latest_lookups}} l ON l.sub_id = f.sub_id
WHERE upper(l.flair) IN (SELECT label FROM verdict_labels)
