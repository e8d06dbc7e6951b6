SELECT * FROM {{nb_model}} m
