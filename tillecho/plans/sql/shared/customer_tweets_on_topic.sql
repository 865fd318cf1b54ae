SELECT * FROM with_tweet_time(tweets_on_topic) WHERE inbound
