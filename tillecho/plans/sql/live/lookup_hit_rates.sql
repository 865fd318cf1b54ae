WITH outcomes AS (
    SELECT 'first_names' AS lookup, sent_day,
        first_name <> '' AND first_name IN (SELECT first_name FROM first_names) AS is_hit
    FROM with_gender(sales_on_topic)
    UNION ALL
    SELECT 'sentiment_lexicon', sent_day, list_has_any(
        regexp_extract_all(lower(text), '[a-z'']+'), (SELECT list(word) FROM sentiment_lexicon WHERE kind = 'polar'))
    FROM customer_tweets_on_topic
    UNION ALL
    SELECT 'brand_rules', sent_day,
        text IN (SELECT text FROM rule_matches(customer_tweets_on_topic) WHERE NOT is_fallback)
    FROM customer_tweets_on_topic
)
SELECT lookup, sent_day AS day, count(*) AS n_rows, count(*) FILTER (is_hit) AS n_hits,
    n_hits / n_rows AS hit_rate, hit_rate < 0.5 AS too_low
FROM outcomes GROUP BY lookup, sent_day
