SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY coalesce(sum(sales), 0) DESC, customer_name)::INTEGER AS place,
    customer_name, gender_predicted, coalesce(sum(sales), 0)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS n_orders, max(day) AS last_order
FROM with_gender(dated_lines)
WHERE state IS NOT NULL AND customer_name IS NOT NULL
GROUP BY state, customer_name, gender_predicted
QUALIFY place <= 10
