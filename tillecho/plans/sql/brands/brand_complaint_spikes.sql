WITH counts AS (
    SELECT brand, day, count(*) AS n FROM tweet_history_facts WHERE is_complaint GROUP BY ALL
)
SELECT today.brand, today.day, today.n AS n_complaints,
    avg(coalesce(earlier.n, 0)) AS baseline_mean, stddev_samp(coalesce(earlier.n, 0)) AS baseline_sd
FROM counts today
JOIN daily_complaints feed ON today.day - feed.day BETWEEN 1 AND 28
LEFT JOIN counts earlier ON earlier.brand = today.brand AND earlier.day = feed.day
GROUP BY today.brand, today.day, today.n
-- The margin keeps floating-point error from deciding a tie.
HAVING count(*) >= 14 AND today.n >= 3 AND today.n > baseline_mean + 3 * baseline_sd + 1e-10
