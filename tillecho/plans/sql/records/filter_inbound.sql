SELECT * FROM decode_tweets WHERE inbound
