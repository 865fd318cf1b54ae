SELECT msg_offset, sent_day, payload, well_formed, fields['Row ID'].whole AS row_id,
    fields['Order ID'].text AS order_id, fields['Order Date'].text AS order_date,
    fields['Customer Name'].text AS customer_name, fields['Category'].text AS category,
    fields['Sub-Category'].text AS sub_category, fields['Sales'].number AS sales,
    try_cast(fields['Quantity'].whole AS INTEGER) AS quantity, fields['Discount'].number AS discount,
    fields['Profit'].number AS profit, fields['State'].text AS state
FROM message_values(order_messages)
