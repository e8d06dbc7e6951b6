SELECT oid, label_id,
       CASE WHEN ('0x' || substr(md5('split:42:' || coalesce(post_id, oid)), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT d.*, v.label_id FROM {{document_words}} d JOIN verdict_labels v ON v.label = d.label) t
