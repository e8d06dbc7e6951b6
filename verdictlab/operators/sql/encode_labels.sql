SELECT e._id.oid AS oid, v.label_id
FROM extracted_posts e JOIN verdict_labels v ON v.label = e.label
