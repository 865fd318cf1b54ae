SELECT msg_offset, sent_at, sent_day, payload, well_formed,
    fields['tweet_id'].text AS tweet_id, fields['author_id'].text AS author_id,
    fields['inbound'].flag AS inbound, fields['created_at'].text AS created_at, fields['text'].text AS text,
    CASE WHEN fields['in_response_to_tweet_id'].number % 1 = 0
        THEN try_cast(fields['in_response_to_tweet_id'].text AS DECIMAL(38, 0))::VARCHAR END AS answered_id
FROM message_values(tweet_messages)
