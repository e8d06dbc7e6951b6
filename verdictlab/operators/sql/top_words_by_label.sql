SELECT label, rank, word, n FROM (
  SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INTEGER AS rank
  FROM {{word_counts_by_label}} w
) t
WHERE rank <= 30
