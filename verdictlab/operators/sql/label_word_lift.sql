WITH w AS (SELECT * FROM {{word_counts_by_label}} x),
cells AS (
  SELECT label, word, n, sum(n) OVER (PARTITION BY label) AS s, sum(n) OVER (PARTITION BY word) AS c, sum(n) OVER () AS total
  FROM w
),
odds AS (
  SELECT label, word, n, c, 1000.0::DOUBLE * c / total AS ap,
         ln((n + ap) / (s + 1000.0::DOUBLE - n - ap)) - ln(c::DOUBLE / (total - c)) AS log_odds
  FROM cells WHERE n * total > c * s
),
scored AS (SELECT *, log_odds / sqrt(1 / (n + ap) + 1 / (c + ap)) AS z FROM odds)
SELECT label, rank, word, n, log_odds, z
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY z DESC, word)::INTEGER AS rank FROM scored) t
WHERE rank <= 30
