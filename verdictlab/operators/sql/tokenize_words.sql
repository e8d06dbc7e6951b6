SELECT oid, field, sentence_no,
       regexp_extract_all(
         regexp_replace(sentence, '(?i)(n''t|''(?:s|m|d|re|ve|ll))([^\p{L}\p{Nd}]|$)', '\2', 'g'),
         '[\p{L}\p{Nd}]+(?:[-''./_][\p{L}\p{Nd}]+)*') AS tokens
FROM {{split_sentences}} s
