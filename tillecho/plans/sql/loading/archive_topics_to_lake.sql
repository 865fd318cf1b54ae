SELECT feed, make_timestamp(epoch_us(sent_at))::DATE AS day, count(*) AS n_messages,
    count(*) FILTER (payload IS NULL) AS n_null, coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT 'sales' AS feed, * FROM order_messages UNION ALL SELECT 'tweets', * FROM tweet_messages)
GROUP BY ALL
