SELECT feed, msg_offset,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN id IS NULL THEN 'no_id'
        WHEN day IS NULL THEN 'bad_date'
        WHEN lacks_value THEN 'no_value' END AS reason
FROM (
    SELECT 'sales' AS feed, msg_offset, payload, well_formed, order_id AS id, day, sales IS NULL AS lacks_value
    FROM dated_sales_on_topic
    UNION ALL
    SELECT 'tweets', msg_offset, payload, well_formed, tweet_id, day, inbound IS NULL OR text IS NULL
    FROM with_tweet_time(tweets_on_topic)
)
WHERE reason IS NOT NULL
