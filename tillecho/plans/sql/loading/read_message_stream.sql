SELECT msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, octet_length(payload)::INTEGER AS n_bytes,
    md5(payload) AS checksum
FROM tweet_messages
