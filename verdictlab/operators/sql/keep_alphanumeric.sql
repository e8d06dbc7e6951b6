SELECT oid, field, sentence_no,
       list_filter(tokens, lambda w: regexp_full_match(w, '[\p{L}\p{Nd}]+')) AS tokens
FROM {{tokenize_words}} t
