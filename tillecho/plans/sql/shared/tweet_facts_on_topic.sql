SELECT * FROM with_brand(scored_tweets_on_topic)
