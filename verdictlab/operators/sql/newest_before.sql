SELECT row_number() OVER (ORDER BY created_utc DESC, sub_id)::INTEGER AS rank, sub_id, created_utc
FROM {{candidates}} c
WHERE created_utc < (SELECT max(created_utc) + 1 FROM {{candidates}} m)
ORDER BY created_utc DESC, sub_id
LIMIT 100
