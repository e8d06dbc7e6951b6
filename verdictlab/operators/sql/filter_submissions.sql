SELECT sub_id, forum, author, created_utc, retrieved_at, score, num_comments, selftext
FROM submissions
WHERE lower(forum) = 'wasiwrong' AND score > 10
