WITH placed AS MATERIALIZED (
    SELECT DISTINCT * FROM tweet_history_facts JOIN reply_paths USING (tweet_id)
), cases AS (
    SELECT opening.brand, opening.n_tweets, coalesce(later.sentiment_label, 'Silent') AS outcome
    FROM placed opening
    LEFT JOIN placed later
        ON later.root_id = opening.tweet_id AND later.depth > 0 AND later.author_id = opening.author_id
    WHERE opening.depth = 0 AND opening.is_complaint AND opening.author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opening.tweet_id ORDER BY later.depth DESC, later.tweet_id DESC) = 1
)
SELECT brand, outcome, count(*) AS n_cases, avg(n_tweets) AS mean_tweets FROM cases GROUP BY ALL
