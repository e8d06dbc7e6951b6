SELECT oid, label_id FROM {{balanced}} b
