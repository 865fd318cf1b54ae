SELECT brand,
    row_number() OVER (
        PARTITION BY brand ORDER BY sentiment_score, parsed_date DESC NULLS LAST, tweet_id)::INTEGER AS place,
    tweet_id, text, sentiment_score, parsed_date
FROM (SELECT DISTINCT * FROM tweet_history_facts WHERE is_complaint)
QUALIFY place <= 10
