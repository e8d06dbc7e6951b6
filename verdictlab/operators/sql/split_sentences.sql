WITH fields AS (
  SELECT _id.oid AS oid, 'header' AS field, coalesce(header, '') AS text FROM extracted_posts
  UNION ALL
  SELECT _id.oid AS oid, 'content' AS field, coalesce(content, '') AS text FROM extracted_posts
),
parts AS (
  SELECT oid, field, string_split(regexp_replace(text, '([.!?])[ \t\r\n]+', '\1' || chr(31), 'g'), chr(31)) AS s
  FROM fields
)
SELECT oid, field, unnest(range(len(s)))::INTEGER AS sentence_no, unnest(s) AS sentence
FROM parts
