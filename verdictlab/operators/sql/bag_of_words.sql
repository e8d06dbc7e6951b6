SELECT oid, term, count(*)::BIGINT AS count
FROM (SELECT oid, unnest(tokens) AS term FROM {{document_words}} d) o
WHERE term IN (SELECT term FROM {{fit_vocabulary}} v)
GROUP BY oid, term
