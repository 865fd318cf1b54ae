SELECT inbound, sentiment_label, count(*) AS n_tweets,
    min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM with_sentiment(tweets) GROUP BY ALL
