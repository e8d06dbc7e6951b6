SELECT label, word, count(*)::BIGINT AS n FROM {{filter_ignored_words}} f GROUP BY label, word
