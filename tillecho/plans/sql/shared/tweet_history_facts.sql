SELECT * FROM with_brand(scored_customer_tweets)
