WITH contests AS (
    SELECT priority, winner, count(*) AS n
    FROM (SELECT priority, min(priority) OVER (PARTITION BY tweet_id) AS winner FROM customer_tweet_matches)
    GROUP BY ALL
)
SELECT priority, brand, coalesce(sum(n), 0)::BIGINT AS n_matched,
    coalesce(sum(n) FILTER (winner = priority), 0)::BIGINT AS n_won,
    first(winner ORDER BY n DESC, winner) FILTER (winner <> priority) AS top_rival
FROM brand_rules LEFT JOIN contests USING (priority) GROUP BY priority, brand
