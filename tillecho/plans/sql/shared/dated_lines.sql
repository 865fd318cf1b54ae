SELECT * FROM with_order_day(order_lines)
