SELECT oid, field, sentence_no,
       list_filter(tokens, lambda w: NOT regexp_full_match(w, '\p{Nd}+(?:\.\p{Nd}+)?')) AS tokens
FROM {{tokenize_words}} t
