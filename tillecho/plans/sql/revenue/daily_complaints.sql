SELECT day, count(*) AS n_tweets, count(*) FILTER (is_complaint) AS n_complaints
FROM scored_customer_tweets WHERE day IS NOT NULL GROUP BY day
