-- Adds the UTC time and day, which are null where the written time is not valid.
SELECT *,
    CASE WHEN regexp_full_match(
            created_at[5:], '[A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]((0\d|1[0-7])[0-5]\d|1800) \d{4}')
            AND created_at NOT LIKE '%0000'
        THEN make_timestamp(epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))) END AS parsed_date,
    parsed_date::DATE AS day
FROM input_rows
