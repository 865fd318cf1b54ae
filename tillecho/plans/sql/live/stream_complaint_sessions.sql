WITH complaints AS (
    SELECT author_id, parsed_date, sentiment_score,
        parsed_date > lag(parsed_date) OVER (PARTITION BY author_id ORDER BY parsed_date) + INTERVAL 30 MINUTE
            AS opens
    FROM scored_tweets_on_topic WHERE is_complaint AND author_id IS NOT NULL AND parsed_date IS NOT NULL
)
SELECT author_id, min(parsed_date) AS first_at, max(parsed_date) AS last_at, count(*) AS n_complaints,
    min(sentiment_score) AS min_score
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY parsed_date) AS episode FROM complaints
)
GROUP BY author_id, episode
