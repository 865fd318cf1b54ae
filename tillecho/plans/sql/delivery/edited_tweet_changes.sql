WITH versions AS (
    SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM tweet_facts_on_topic WHERE tweet_id IS NOT NULL GROUP BY tweet_id
)
SELECT earliest.sentiment_label AS first_label, latest.sentiment_label AS last_label, count(*) AS n_tweets,
    count(*) FILTER (earliest.brand <> latest.brand) AS n_retagged
FROM versions
JOIN tweet_facts_on_topic earliest ON earliest.msg_offset = first_offset
JOIN tweet_facts_on_topic latest ON latest.msg_offset = last_offset
WHERE earliest.text IS DISTINCT FROM latest.text
GROUP BY ALL
