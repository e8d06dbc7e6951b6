SELECT oid, field, sentence_no,
       list_filter(tokens, lambda w, i: NOT (regexp_matches(w, '^\p{Lu}') AND i > 1 AND w <> 'I')) AS tokens
FROM {{tokenize_words}} t
