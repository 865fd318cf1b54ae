WITH days AS (
    SELECT day FROM revenue_vs_complaints
), complained AS (
    SELECT day, brand, count(*) AS n FROM tweet_history_facts JOIN days USING (day) WHERE is_complaint GROUP BY ALL
), sold AS (
    SELECT day, sub_category, sum(sales) AS amount
    FROM dated_lines JOIN days USING (day) WHERE sub_category IS NOT NULL GROUP BY ALL
), brand_series AS (
    SELECT day, brand, coalesce(n, 0) AS x
    FROM (SELECT day, unnest((SELECT list(DISTINCT brand) FROM complained)) AS brand FROM days)
    LEFT JOIN complained USING (day, brand)
), product_series AS (
    SELECT day, sub_category, coalesce(amount, 0) AS y
    FROM (SELECT day, unnest((SELECT list(DISTINCT sub_category) FROM sold)) AS sub_category FROM days)
    LEFT JOIN sold USING (day, sub_category)
)
SELECT brand, sub_category, count(*) AS n_days, sum(x)::BIGINT AS n_complaints, sum(y)::DOUBLE AS revenue,
    nullif(corr(x, y), 'NaN') AS pearson_r
FROM brand_series JOIN product_series USING (day) GROUP BY ALL
