WITH pairs AS (
    SELECT 'rank' AS variant,
        rank() OVER (ORDER BY n_complaints) + (count(*) OVER (PARTITION BY n_complaints) - 1) / 2 AS x,
        rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2 AS y
    FROM revenue_vs_complaints
    UNION ALL
    SELECT 'weekday_adjusted', n_complaints - avg(n_complaints) OVER alike, revenue - avg(revenue) OVER alike
    FROM revenue_vs_complaints WINDOW alike AS (PARTITION BY isodow(day))
    UNION ALL
    SELECT 'daily_change', d.n_complaints - earlier.n_complaints, d.revenue - earlier.revenue
    FROM revenue_vs_complaints d JOIN revenue_vs_complaints earlier ON d.day - earlier.day = 1
    UNION ALL
    SELECT 'complaint_share', n_complaints / n_tweets, revenue FROM revenue_vs_complaints
)
SELECT variant, count(x) AS n_days, nullif(corr(x, y), 'NaN') AS r
FROM (VALUES ('rank'), ('weekday_adjusted'), ('daily_change'), ('complaint_share')) variants(variant)
LEFT JOIN pairs USING (variant)
GROUP BY variant
