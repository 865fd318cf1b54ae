-- Every tweet that leads to a root, with that root and the steps to it, walking down from the roots.
WITH RECURSIVE links AS (
    SELECT DISTINCT tweet_id, in_response_to_tweet_id AS parent FROM tweets
), placed AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT tweet_id FROM links)
    UNION ALL
    SELECT links.tweet_id, root_id, depth + 1 FROM placed JOIN links ON links.parent = placed.tweet_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS n_tweets FROM placed
