SELECT msg_offset, tweet_id, brand, parsed_date
FROM tweet_facts_on_topic asked
WHERE is_complaint AND tweet_id IS NOT NULL AND parsed_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM with_tweet_time(tweets_on_topic) reply
    WHERE NOT reply.inbound AND reply.answered_id = asked.tweet_id
        AND date_diff('second', asked.parsed_date, reply.parsed_date) BETWEEN 0 AND 3600
)
