SELECT * EXCLUDE (sent_day, payload, well_formed, row_id) FROM sales_on_topic
