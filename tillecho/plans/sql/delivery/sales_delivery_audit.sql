WITH numbers AS (
    SELECT row_id, count(*) AS n, lag(row_id) OVER (ORDER BY row_id) AS previous
    FROM sales_on_topic WHERE row_id IS NOT NULL GROUP BY row_id
)
SELECT 'lost' AS finding, previous + 1 AS first_row, row_id - 1 AS last_row, row_id - 1 - previous AS n_rows
FROM numbers WHERE previous + 1 < row_id
UNION ALL
SELECT 'repeated', row_id, row_id, n - 1 FROM numbers WHERE n > 1
