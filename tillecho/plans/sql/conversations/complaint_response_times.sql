WITH waits AS (
    SELECT asked.tweet_id, brand, min(date_diff('second', asked.parsed_date, reply.parsed_date)) AS wait
    FROM tweet_history_facts asked
    LEFT JOIN with_tweet_time(tweets) reply
        ON reply.in_response_to_tweet_id = asked.tweet_id AND NOT reply.inbound
            AND reply.parsed_date >= asked.parsed_date
    WHERE is_complaint AND asked.day IS NOT NULL GROUP BY ALL
)
SELECT brand, count(*) AS n_complaints, count(wait) AS n_answered,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.5 * n_answered)::BIGINT] AS median_wait_s,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.9 * n_answered)::BIGINT] AS p90_wait_s
FROM waits GROUP BY brand
