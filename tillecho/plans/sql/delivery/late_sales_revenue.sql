SELECT day,
    coalesce(sum(sales) FILTER (sent_day <= day), 0) AS revenue_same_day,
    coalesce(sum(sales) FILTER (sent_day <= day + 1), 0) AS revenue_next_day,
    coalesce(sum(sales) FILTER (sent_day <= day + 7), 0) AS revenue_next_week,
    coalesce(sum(sales), 0) AS revenue, max(sent_day) AS last_sent
FROM dated_sales_on_topic WHERE day IS NOT NULL GROUP BY day
