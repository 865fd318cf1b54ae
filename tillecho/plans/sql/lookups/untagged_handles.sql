SELECT row_number() OVER (ORDER BY count(DISTINCT tweet_id) DESC, lower(found))::INTEGER AS place,
    lower(found) AS handle, count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT author_id) AS n_authors
FROM (
    SELECT tweet_id, author_id, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS found
    FROM customer_tweets
    WHERE tweet_id NOT IN (SELECT tweet_id FROM customer_tweet_matches WHERE NOT is_fallback)
)
WHERE NOT regexp_full_match(found, '\d+')
GROUP BY lower(found) QUALIFY place <= 100
