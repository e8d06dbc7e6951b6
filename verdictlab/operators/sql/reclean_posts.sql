SELECT c.* FROM {{cleaned_posts}} c
WHERE c.oid IN (SELECT oid FROM {{dedupe_stored_posts}} d)
