WITH occ AS (SELECT oid, unnest(tokens) AS term FROM {{document_words}} d),
stats AS (SELECT term, count(*)::BIGINT AS n, count(DISTINCT oid)::BIGINT AS n_docs FROM occ GROUP BY term)
SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS term_index, n, n_docs
FROM stats
QUALIFY term_index < 262144
