WITH b AS (SELECT * FROM {{balanced}} x),
occ AS (SELECT label_id, unnest(tokens) AS term FROM b),
terms AS (SELECT DISTINCT term FROM occ),
priors AS (SELECT label_id, count(*) AS n_c FROM b GROUP BY label_id),
tot AS (SELECT sum(n_c) AS n_rows, count(*) AS n_classes FROM priors),
v AS (SELECT count(*) AS n_terms FROM terms),
s AS (SELECT label_id, term, count(*) AS s_cj FROM occ GROUP BY label_id, term),
sc AS (SELECT label_id, count(*) AS s_c FROM occ GROUP BY label_id)
SELECT p.label_id::INTEGER AS label_id, t.term,
       ln((p.n_c + 1.0) / ((SELECT n_rows FROM tot) + (SELECT n_classes FROM tot) * 1.0)) AS log_prior,
       ln((coalesce(s.s_cj, 0) + 1.0) / (sc.s_c + (SELECT n_terms FROM v) * 1.0)) AS log_theta
FROM priors p CROSS JOIN terms t
JOIN sc ON sc.label_id = p.label_id
LEFT JOIN s ON s.label_id = p.label_id AND s.term = t.term
