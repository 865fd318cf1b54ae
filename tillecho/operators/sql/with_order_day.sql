-- Adds the day, which is null where the date is not valid.
SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') AND order_date NOT LIKE '%0000'
        THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS day
FROM input_rows
