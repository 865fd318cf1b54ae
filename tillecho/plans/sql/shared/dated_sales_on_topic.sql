SELECT * FROM with_order_day(sales_on_topic)
