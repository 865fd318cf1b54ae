SELECT row_id, first_name, gender_predicted FROM with_gender(order_lines)
