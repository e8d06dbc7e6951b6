SELECT d.oid, v.label_id, d.tokens
FROM {{document_words}} d JOIN verdict_labels v ON v.label = d.label
