SELECT term, n_docs, ln(((SELECT count(*) FROM extracted_posts) + 1.0) / (n_docs + 1.0)) AS idf
FROM {{fit_vocabulary}} v
