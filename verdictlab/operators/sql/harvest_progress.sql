WITH c AS (SELECT * FROM {{candidates}} x),
pages AS (SELECT range::INTEGER AS page FROM range(1, (SELECT max(page) FROM c) + 1)),
grid AS (SELECT p.page, v.label FROM pages p, verdict_labels v),
counts AS (SELECT page, label, count(*) AS n FROM c WHERE label IS NOT NULL GROUP BY page, label)
SELECT g.page, g.label,
       (sum(coalesce(n.n, 0)) OVER (PARTITION BY g.label ORDER BY g.page))::BIGINT AS n_cum
FROM grid g LEFT JOIN counts n ON n.page = g.page AND n.label = g.label
