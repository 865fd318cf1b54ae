SELECT tweet_id, sentiment_score, sentiment_label FROM with_sentiment(tweets)
