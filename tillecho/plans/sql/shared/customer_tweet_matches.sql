SELECT DISTINCT tweet_id, priority, brand, is_fallback
FROM customer_tweets JOIN rule_matches(customer_tweets) USING (text)
