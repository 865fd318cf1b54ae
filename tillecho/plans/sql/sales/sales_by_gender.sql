SELECT category, gender_predicted, count(*) AS n_lines, count(DISTINCT customer_name) AS n_customers,
    coalesce(sum(sales), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit,
    revenue / nullif(sum(sum(sales)) OVER (PARTITION BY category), 0) AS revenue_share
FROM with_gender(order_lines) GROUP BY category, gender_predicted
