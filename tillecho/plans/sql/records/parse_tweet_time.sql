SELECT tweet_id, parsed_date, day FROM with_tweet_time(tweets)
