WITH entries AS (
    SELECT 'sales' AS feed, msg_offset, unnest(map_entries(fields)) AS entry,
        ['Order ID', 'Order Date', 'Customer Name', 'Category', 'Sub-Category', 'Sales', 'Quantity', 'Discount',
            'Profit', 'State'] AS declared_keys
    FROM message_values(order_messages)
    UNION ALL
    SELECT 'tweets', msg_offset, unnest(map_entries(fields)), ['tweet_id', 'inbound', 'created_at', 'text']
    FROM message_values(tweet_messages)
)
SELECT feed, entry.key AS field, entry.value.kind AS value_kind, list_contains(declared_keys, entry.key) AS declared,
    count(*) AS n_messages, min(msg_offset) AS first_offset
FROM entries GROUP BY ALL
