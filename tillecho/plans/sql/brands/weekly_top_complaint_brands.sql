WITH counts AS (
    SELECT date_trunc('week', day)::DATE AS week_start, category, brand, count(*) AS n
    FROM tweet_history_facts WHERE is_complaint AND day IS NOT NULL AND priority IS NOT NULL GROUP BY ALL
)
SELECT c.week_start, c.category,
    row_number() OVER (PARTITION BY c.week_start, c.category ORDER BY c.n DESC, c.brand)::INTEGER AS place,
    c.brand, c.n AS n_complaints, coalesce(earlier.n, 0) AS previous_complaints
FROM counts c
LEFT JOIN counts earlier
    ON earlier.week_start = c.week_start - 7 AND earlier.category = c.category AND earlier.brand = c.brand
QUALIFY place <= 3
