SELECT msg_offset, row_id, order_id, sales, day AS parsed_date
FROM dated_sales_on_topic
QUALIFY row_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY row_id)
