SELECT reply.author_id AS account, brand, count(DISTINCT asked.tweet_id) AS n_tweets,
    n_tweets / sum(count(DISTINCT asked.tweet_id)) OVER (PARTITION BY account) AS account_share,
    n_tweets / sum(count(DISTINCT asked.tweet_id)) OVER (PARTITION BY brand) AS brand_share
FROM with_brand(customer_tweets) asked JOIN tweets reply ON reply.in_response_to_tweet_id = asked.tweet_id
WHERE NOT reply.inbound AND reply.author_id IS NOT NULL
GROUP BY account, brand
