SELECT sent_day AS day, count(*) AS n_messages, count(delay) AS n_timed, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 3600) AS n_over_hour, count(*) FILTER (delay > 86400) AS n_over_day,
    list(delay ORDER BY delay NULLS LAST)[ceil(0.95 * n_timed)::BIGINT] AS p95_delay_s, max(delay) AS max_delay_s
FROM (
    SELECT sent_day, (floor(epoch(sent_at)) - epoch(parsed_date))::BIGINT AS delay
    FROM with_tweet_time(tweets_on_topic)
)
GROUP BY sent_day
