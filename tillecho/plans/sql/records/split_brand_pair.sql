SELECT tweet_id, brand || '|' || category AS brand_info, brand, category FROM with_brand(customer_tweets)
