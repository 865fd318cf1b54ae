SELECT word, count(*) AS n_examples,
    sum(CASE verdict WHEN 'Positive' THEN 1 WHEN 'Negative' THEN -1 ELSE 0 END) / count(*) AS lean
FROM (
    SELECT verdict, unnest(list_distinct(regexp_extract_all(lower(text), '[a-z'']+'))) AS word
    FROM judged_tweets WHERE sentiment_label = 'Neutral'
)
WHERE word NOT IN (SELECT word FROM sentiment_lexicon)
GROUP BY word HAVING n_examples >= 3 AND abs(lean) >= 0.8
