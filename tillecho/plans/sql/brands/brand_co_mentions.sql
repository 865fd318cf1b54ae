WITH mentions AS (
    SELECT tweet_id, brand, is_complaint, count(*) OVER (PARTITION BY brand) AS n_mentions
    FROM customer_tweet_matches JOIN scored_customer_tweets USING (tweet_id)
    WHERE NOT is_fallback GROUP BY tweet_id, brand, is_complaint
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_tweets, count(*) FILTER (a.is_complaint) AS n_complaints,
    n_tweets / (any_value(a.n_mentions + b.n_mentions) - n_tweets) AS overlap
FROM mentions a JOIN mentions b ON a.tweet_id = b.tweet_id AND a.brand < b.brand
GROUP BY brand_a, brand_b
