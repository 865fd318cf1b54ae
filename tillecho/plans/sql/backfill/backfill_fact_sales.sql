SELECT row_id, order_id, order_date, customer_name, category, sub_category, sales::DOUBLE AS sales, quantity,
    discount::DOUBLE AS discount, profit::DOUBLE AS profit, state, gender_predicted, day AS parsed_date
FROM with_gender(dated_lines)
