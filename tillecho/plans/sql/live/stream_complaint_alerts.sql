SELECT time_bucket(INTERVAL 15 MINUTE, parsed_date) - to_minutes(minutes_back) AS window_start, brand,
    count(*) AS n_tweets, count(*) FILTER (is_complaint) AS n_complaints
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM tweet_facts_on_topic)
WHERE parsed_date IS NOT NULL AND brand <> 'Unknown'
GROUP BY ALL HAVING n_complaints >= 3 AND n_complaints > n_tweets / 2
