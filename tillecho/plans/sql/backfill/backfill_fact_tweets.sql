SELECT tweet_id::VARCHAR AS tweet_id, inbound, created_at, text, sentiment_score,
    brand || '|' || category AS brand_info, brand, category, sentiment_label, parsed_date
FROM tweet_history_facts
