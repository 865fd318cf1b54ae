SELECT * FROM with_tweet_time(tweets) WHERE inbound
