SELECT *, sentiment_label = 'Negative' AS is_complaint FROM with_sentiment(customer_tweets)
