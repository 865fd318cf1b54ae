SELECT (3 - grouping(state) - grouping(category) - grouping(sub_category))::INTEGER AS depth,
    state, category, sub_category, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit, coalesce(sum(profit), 0)::DOUBLE / nullif(revenue, 0) AS margin
FROM order_lines GROUP BY ROLLUP (state, category, sub_category)
