WITH k AS (SELECT * FROM {{kept_words}} x),
lem AS (SELECT * FROM {{lemmatize_tokens}} y),
texts AS (
  SELECT k.oid, k.field, string_agg(lem.lemma, ' ' ORDER BY k.sentence_no, k.word_no) AS text
  FROM k JOIN lem ON lem.word = k.lower_word
  GROUP BY k.oid, k.field
)
SELECT e._id.oid AS oid, e.post_id, e.label,
       coalesce(h.text, '') AS header, coalesce(c.text, '') AS content, e.created_at
FROM extracted_posts e
LEFT JOIN texts h ON h.oid = e._id.oid AND h.field = 'header'
LEFT JOIN texts c ON c.oid = e._id.oid AND c.field = 'content'
