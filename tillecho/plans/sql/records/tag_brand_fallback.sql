SELECT tweet_id, priority, brand, category FROM with_brand(tweets) WHERE is_fallback IS NOT false
