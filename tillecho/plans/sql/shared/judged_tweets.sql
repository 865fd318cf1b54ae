SELECT verdict, text, sentiment_label
FROM tweet_labels JOIN (SELECT DISTINCT tweet_id, text, sentiment_label FROM scored_customer_tweets) USING (tweet_id)
WHERE verdict IN ('Positive', 'Neutral', 'Negative')
