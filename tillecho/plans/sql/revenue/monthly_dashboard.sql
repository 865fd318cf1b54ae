WITH sold AS (
    SELECT date_trunc('month', day)::DATE AS month, sum(sales) AS revenue, sum(profit) AS profit,
        count(DISTINCT order_id) AS n_orders
    FROM dated_lines WHERE day IS NOT NULL GROUP BY ALL
), tweeted AS (
    SELECT date_trunc('month', day)::DATE AS month, sum(n_tweets) AS n_tweets, sum(n_complaints) AS n_complaints
    FROM daily_complaints GROUP BY ALL
), months AS (
    SELECT month, coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(profit, 0)::DOUBLE AS profit,
        coalesce(n_orders, 0) AS n_orders, coalesce(n_tweets, 0)::BIGINT AS n_tweets,
        coalesce(n_complaints, 0)::BIGINT AS n_complaints
    FROM sold FULL JOIN tweeted USING (month)
)
SELECT m.*, CASE WHEN earlier.revenue > 0 THEN m.revenue / earlier.revenue - 1 END AS revenue_growth,
    m.n_complaints / nullif(m.n_orders, 0) AS complaints_per_order
FROM months m LEFT JOIN months earlier ON earlier.month = m.month - INTERVAL 1 MONTH
