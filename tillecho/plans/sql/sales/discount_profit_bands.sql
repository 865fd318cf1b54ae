SELECT sub_category,
    CASE WHEN discount = 0 THEN 'none'
        WHEN discount > 0 AND discount <= 0.2 THEN 'low'
        WHEN discount > 0.2 AND discount <= 0.5 THEN 'medium'
        WHEN discount > 0.5 AND discount <= 1 THEN 'high'
        ELSE 'unknown' END AS band,
    count(*) AS n_lines, count(*) FILTER (profit < 0) AS n_loss_lines, coalesce(sum(sales), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit, coalesce(sum(profit), 0)::DOUBLE / nullif(revenue, 0) AS margin
FROM order_lines GROUP BY sub_category, band
