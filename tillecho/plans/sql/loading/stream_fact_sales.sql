SELECT order_id, order_date, customer_name, category, sub_category, sales, quantity, discount, profit, state,
    gender_predicted, day AS parsed_date
FROM with_gender(dated_sales_on_topic)
