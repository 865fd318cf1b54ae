WITH counts AS (
    SELECT brand, term, count(*) FILTER (is_complaint) AS n_complaints, count(*) FILTER (NOT is_complaint) AS n_other,
        (n_complaints + 1) / (n_other + 1) AS ratio
    FROM (
        SELECT DISTINCT tweet_id, brand, is_complaint, unnest(regexp_extract_all(lower(text), '[a-z'']+')) AS term
        FROM tweet_history_facts
    )
    WHERE length(term) >= 3 AND term NOT IN (SELECT word FROM sentiment_lexicon)
    GROUP BY brand, term HAVING n_complaints >= 3
)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY ratio DESC, n_complaints DESC, term)::INTEGER AS place,
    term, n_complaints, n_other, ratio
FROM counts QUALIFY place <= 10
