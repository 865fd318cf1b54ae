WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT DISTINCT tweet_id, in_response_to_tweet_id AS parent, inbound, brand, category,
        is_fallback IS false AS specific
    FROM with_brand(tweets)
), handed_down AS (
    SELECT tweet_id, brand, category, tweet_id AS source_tweet_id, 0 AS hops FROM nodes WHERE specific
    UNION ALL
    SELECT nodes.tweet_id, above.brand, above.category, source_tweet_id, hops + 1
    FROM handed_down above JOIN nodes ON nodes.parent = above.tweet_id AND NOT nodes.specific
)
SELECT tweet_id, coalesce(handed_down.brand, nodes.brand) AS brand,
    coalesce(handed_down.category, nodes.category) AS category, source_tweet_id, hops
FROM nodes LEFT JOIN handed_down USING (tweet_id) WHERE inbound AND NOT specific
