WITH t AS (SELECT * FROM {{tokenize_words}} x),
occ AS (
  SELECT oid, field, sentence_no, unnest(tokens) AS word, unnest(range(len(tokens))) AS word_no FROM t
),
kept AS (
  SELECT * FROM occ WHERE word NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop')
)
SELECT t.oid, t.field, t.sentence_no,
       coalesce(list(k.word ORDER BY k.word_no) FILTER (WHERE k.word IS NOT NULL), []) AS tokens
FROM t LEFT JOIN kept k ON k.oid = t.oid AND k.field = t.field AND k.sentence_no = t.sentence_no
GROUP BY t.oid, t.field, t.sentence_no
