SELECT date_trunc('hour', parsed_date) AS hour_start, brand, count(*) AS n_tweets,
    count(*) FILTER (sentiment_label = 'Positive') AS n_positive, count(*) FILTER (is_complaint) AS n_negative,
    min(sentiment_score) AS min_score
FROM tweet_facts_on_topic WHERE parsed_date IS NOT NULL GROUP BY ALL
