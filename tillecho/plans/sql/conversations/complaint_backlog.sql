WITH complaints AS (
    SELECT DISTINCT tweet_id, brand, parsed_date, day FROM tweet_history_facts WHERE is_complaint AND day IS NOT NULL
), cases AS (
    SELECT c.tweet_id, c.brand, c.day AS made_on, min(a.day) AS answered_on
    FROM complaints c
    LEFT JOIN with_tweet_time(tweets) a
        ON a.in_response_to_tweet_id = c.tweet_id AND NOT a.inbound AND a.parsed_date >= c.parsed_date
    GROUP BY ALL
), days AS (
    SELECT brand, made_on AS day FROM cases
    UNION
    SELECT brand, answered_on FROM cases WHERE answered_on IS NOT NULL
)
SELECT brand, day, count(*) FILTER (made_on = day) AS n_made, count(*) FILTER (answered_on = day) AS n_answered,
    count(*) FILTER (made_on <= day AND coalesce(answered_on > day, true)) AS n_open
FROM days JOIN cases USING (brand) GROUP BY brand, day
