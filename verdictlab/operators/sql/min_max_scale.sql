WITH b AS (SELECT * FROM {{bag_of_words}} x),
n AS (SELECT count(*) AS n FROM extracted_posts),
s AS (
  SELECT term,
         CASE WHEN count(*) >= (SELECT n FROM n) THEN min(count) ELSE 0 END AS lo,
         max(count) AS hi
  FROM b GROUP BY term
),
scaled AS (
  SELECT b.oid, b.term,
         CASE WHEN s.hi = s.lo THEN 0.5 ELSE (b.count - s.lo)::DOUBLE / (s.hi - s.lo) END AS value
  FROM b JOIN s ON s.term = b.term
)
SELECT oid, term, value FROM scaled WHERE value <> 0
