SELECT b.oid, b.term, b.count * i.idf AS value
FROM {{bag_of_words}} b JOIN {{idf_weights}} i ON i.term = b.term
