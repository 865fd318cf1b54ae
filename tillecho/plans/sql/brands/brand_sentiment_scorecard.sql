SELECT brand, category, count(*) AS n_tweets,
    count(*) FILTER (sentiment_label = 'Positive') AS n_positive,
    count(*) FILTER (sentiment_label = 'Neutral') AS n_neutral,
    count(*) FILTER (sentiment_label = 'Negative') AS n_negative,
    avg(sentiment_score) AS mean_score, n_negative / n_tweets AS complaint_share,
    n_tweets / sum(count(*)) OVER (PARTITION BY category) AS voice_share
FROM tweet_history_facts GROUP BY brand, category
