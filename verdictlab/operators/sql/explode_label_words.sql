SELECT oid, label, unnest(range(len(tokens)))::INTEGER AS position, unnest(tokens) AS word
FROM {{document_words}} d
