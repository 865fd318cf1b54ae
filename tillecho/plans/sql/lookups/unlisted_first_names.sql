SELECT first_name, count(*) AS n_lines, count(DISTINCT customer_name) AS n_customers,
    coalesce(sum(sales), 0)::DOUBLE AS revenue,
    (SELECT min(listed.first_name) FROM first_names listed
        WHERE lower(regexp_replace(listed.first_name, '[^A-Za-z]', '', 'g')) = lower(lines.first_name)
    ) AS suggestion
FROM with_gender(order_lines) lines
WHERE first_name <> '' AND first_name NOT IN (SELECT first_name FROM first_names)
GROUP BY first_name
