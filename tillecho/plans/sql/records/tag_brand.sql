SELECT tweet_id, priority, brand, category FROM with_brand(tweets)
