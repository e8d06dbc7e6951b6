SELECT sub_id, forum, author, created_utc, retrieved_at, score, num_comments, selftext
FROM (
  SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY retrieved_at) AS rn
  FROM submissions
) t
WHERE rn = 1
