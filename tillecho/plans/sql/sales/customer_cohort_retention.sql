WITH purchases AS (
    SELECT customer_name, sales, date_trunc('month', day)::DATE AS month,
        date_trunc('month', min(day) OVER (PARTITION BY customer_name))::DATE AS cohort
    FROM dated_lines WHERE day IS NOT NULL AND customer_name IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_name) AS n_new FROM purchases GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later,
    count(DISTINCT customer_name) AS n_customers, coalesce(sum(sales), 0)::DOUBLE AS revenue,
    n_customers / any_value(n_new) AS retention
FROM purchases JOIN sizes USING (cohort) GROUP BY cohort, month
