SELECT tweet_id, msg_offset, text, sentiment_score, sentiment_label, brand, category, parsed_date
FROM tweet_facts_on_topic WHERE tweet_id IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY tweet_id)
