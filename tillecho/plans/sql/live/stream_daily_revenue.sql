SELECT day, state, category, count(*) AS n_lines, coalesce(sum(sales), 0) AS revenue,
    coalesce(sum(profit), 0) AS profit
FROM dated_sales_on_topic WHERE day IS NOT NULL GROUP BY ALL
