SELECT * FROM {{cleaned_posts}} c
