SELECT row_id, customer_name, first_name FROM with_gender(order_lines)
