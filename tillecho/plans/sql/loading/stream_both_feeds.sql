SELECT 'fact_sales' AS fact_table, parsed_date AS day, category, gender_predicted AS label, count(*) AS n_rows,
    coalesce(sum(sales), 0) AS revenue
FROM stream_fact_sales GROUP BY ALL
UNION ALL
SELECT 'fact_tweets', parsed_date::DATE, category, sentiment_label, count(*), NULL
FROM stream_fact_tweets GROUP BY ALL
