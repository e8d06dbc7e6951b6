WITH c AS (SELECT * FROM {{candidates}} x),
prog AS (SELECT * FROM {{harvest_progress}} h),
reached AS (SELECT label, min(page) AS page FROM prog WHERE n_cum >= 100 GROUP BY label),
cutoff AS (
  SELECT CASE WHEN (SELECT count(*) FROM reached) = (SELECT count(*) FROM verdict_labels)
              THEN (SELECT max(page) FROM reached)
              ELSE (SELECT max(page) FROM c) END AS page
)
SELECT sub_id AS post_id, label, title AS header, coalesce(selftext, '') AS content, created_utc AS created_at
FROM c
WHERE label IS NOT NULL AND page <= (SELECT page FROM cutoff)
