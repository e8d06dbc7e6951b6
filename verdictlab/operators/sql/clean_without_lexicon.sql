WITH k AS (SELECT * FROM {{kept_words}} x),
nouns AS (SELECT DISTINCT lower_word AS word FROM k WHERE length(lower_word) >= 3),
best AS (
  SELECT word, first(c ORDER BY length(c), c) AS lemma
  FROM {{word_rewrites}} r WHERE c IN (SELECT word FROM nouns) GROUP BY word
),
texts AS (
  SELECT k.oid, k.field, string_agg(coalesce(best.lemma, k.lower_word), ' ' ORDER BY k.sentence_no, k.word_no) AS text
  FROM k LEFT JOIN best ON best.word = k.lower_word
  GROUP BY k.oid, k.field
)
SELECT e._id.oid AS oid, e.post_id, e.label,
       coalesce(h.text, '') AS header, coalesce(c.text, '') AS content, e.created_at
FROM extracted_posts e
LEFT JOIN texts h ON h.oid = e._id.oid AND h.field = 'header'
LEFT JOIN texts c ON c.oid = e._id.oid AND c.field = 'content'
