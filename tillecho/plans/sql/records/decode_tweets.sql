SELECT msg_offset, tweet_id, inbound, created_at, text FROM tweets_on_topic
