SELECT * FROM {{explode_label_words}} e
WHERE word NOT IN (SELECT word FROM word_lists WHERE list_name = 'ignore')
