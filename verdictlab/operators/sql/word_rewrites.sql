SELECT word, c FROM (
    SELECT word, unnest([
      word,
      CASE WHEN suffix(word, 's') THEN left(word, length(word) - 1) END,
      CASE WHEN suffix(word, 'ses') THEN left(word, length(word) - 3) || 's' END,
      CASE WHEN suffix(word, 'ves') THEN left(word, length(word) - 3) || 'f' END,
      CASE WHEN suffix(word, 'xes') THEN left(word, length(word) - 3) || 'x' END,
      CASE WHEN suffix(word, 'zes') THEN left(word, length(word) - 3) || 'z' END,
      CASE WHEN suffix(word, 'ches') THEN left(word, length(word) - 4) || 'ch' END,
      CASE WHEN suffix(word, 'shes') THEN left(word, length(word) - 4) || 'sh' END,
      CASE WHEN suffix(word, 'men') THEN left(word, length(word) - 3) || 'man' END,
      CASE WHEN suffix(word, 'ies') THEN left(word, length(word) - 3) || 'y' END
    ]) AS c FROM (SELECT DISTINCT lower_word AS word FROM {{kept_words}} k) w
) t
WHERE c IS NOT NULL
