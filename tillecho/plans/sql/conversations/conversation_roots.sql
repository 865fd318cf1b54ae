SELECT * FROM (SELECT DISTINCT tweet_id FROM tweets) LEFT JOIN reply_paths USING (tweet_id)
