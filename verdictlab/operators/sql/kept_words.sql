WITH occ AS (
  SELECT oid, field, sentence_no, unnest(tokens) AS word, unnest(range(len(tokens))) AS word_no
  FROM {{tokenize_words}} t
)
SELECT oid, field, sentence_no, word_no, word, lower(word) AS lower_word
FROM occ
WHERE word NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop')
  AND regexp_full_match(word, '[\p{L}\p{Nd}]+')
  AND NOT regexp_full_match(word, '\p{Nd}+')
  AND NOT (regexp_matches(word, '^\p{Lu}') AND word_no > 0 AND word <> 'I')
