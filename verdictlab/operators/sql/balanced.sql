SELECT d.oid, v.label_id, d.tokens
FROM {{document_words}} d
JOIN verdict_labels v ON v.label = d.label
JOIN {{undersample_fractions}} f ON f.label_id = v.label_id
WHERE ('0x' || substr(md5('split:42:' || coalesce(d.post_id, d.oid)), 1, 8))::BIGINT / 4294967296.0 < 0.8
  AND ('0x' || substr(md5('sample:42:' || coalesce(d.post_id, d.oid)), 1, 8))::BIGINT / 4294967296.0 < f.fraction
