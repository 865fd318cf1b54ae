WITH days AS (
    SELECT *
    FROM (SELECT day, coalesce(sum(sales), 0) AS revenue, count(*) AS n_lines FROM dated_sales_on_topic GROUP BY day)
    JOIN (
        SELECT day, count(*) AS n_tweets, count(*) FILTER (is_complaint) AS n_complaints
        FROM scored_tweets_on_topic GROUP BY day
    ) USING (day)
)
SELECT today.*, nullif(corr(d.n_complaints, d.revenue), 'NaN') AS r_to_date
FROM days today JOIN days d ON d.day <= today.day GROUP BY ALL
