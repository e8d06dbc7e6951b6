SELECT label, count(*)::BIGINT AS n
FROM {{stream_ingest}} s
GROUP BY label
