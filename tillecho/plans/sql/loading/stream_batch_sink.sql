SELECT * FROM stream_fact_sales
