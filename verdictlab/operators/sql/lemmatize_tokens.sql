WITH w AS (SELECT DISTINCT lower_word AS word FROM {{kept_words}} k),
cands AS (SELECT word, c FROM {{word_rewrites}} r WHERE c IN (SELECT form FROM lemma_lexicon)),
best AS (SELECT word, first(c ORDER BY length(c), c) AS lemma FROM cands GROUP BY word),
irregular AS (SELECT form AS word, lemma FROM lemma_lexicon WHERE kind = 'irregular')
SELECT w.word, coalesce(i.lemma, b.lemma, w.word) AS lemma
FROM w LEFT JOIN irregular i ON i.word = w.word LEFT JOIN best b ON b.word = w.word
