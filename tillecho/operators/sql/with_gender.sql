SELECT named.*,
    CASE WHEN name_class IN ('female', 'mostly_female') THEN 'Female'
        WHEN name_class IN ('male', 'mostly_male') THEN 'Male'
        ELSE 'Unknown' END AS gender_predicted
FROM (
    SELECT *, regexp_replace(string_split(customer_name, ' ')[1], '[^A-Za-z]', '', 'g') AS first_name
    FROM input_rows
) named
LEFT JOIN first_names USING (first_name)
