WITH days AS (
    SELECT 'sales' AS feed, day, count(*) AS n FROM dated_lines WHERE day IS NOT NULL GROUP BY day
    UNION ALL
    SELECT 'tweets', day, count(*) FROM with_tweet_time(tweets) WHERE day IS NOT NULL GROUP BY day
), neighbours AS (
    SELECT feed, day,
        (SELECT min(day) FROM days other WHERE other.feed = d.feed AND other.day > d.day) AS next_day,
        (SELECT sum(n) FROM days other WHERE other.feed = d.feed AND d.day - other.day BETWEEN 0 AND 6) AS in_week,
        (SELECT avg(n) FROM days other WHERE other.feed = d.feed) AS usual
    FROM days d
)
SELECT feed, day + 1 AS first_day, next_day - 1 AS last_day, (next_day - day - 1)::INTEGER AS n_days
FROM neighbours WHERE next_day > day + 1 AND in_week >= usual
