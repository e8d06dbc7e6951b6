WITH c AS (
  SELECT label_id, count(*)::BIGINT AS n FROM {{train_test_split}} s WHERE split = 'train' GROUP BY label_id
)
SELECT label_id, n, (min(n) OVER ())::DOUBLE / n AS fraction FROM c
