SELECT row_id, order_date, day AS parsed_date FROM with_order_day(order_lines)
