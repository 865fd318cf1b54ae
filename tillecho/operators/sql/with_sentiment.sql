WITH words AS (
    SELECT text, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT DISTINCT text, regexp_extract_all(lower(text), '[a-z'']+') AS found FROM input_rows)
), phrases AS (
    SELECT text, kind, weight,
        lag(kind) OVER in_order AS kind_1, lag(weight) OVER in_order AS weight_1,
        lag(kind, 2) OVER in_order AS kind_2
    FROM words LEFT JOIN sentiment_lexicon USING (word)
    WINDOW in_order AS (PARTITION BY text ORDER BY place)
), amounts AS (
    -- In millionths.
    SELECT text,
        weight::BIGINT * if(kind_1 = 'intensifier', weight_1, 100)
            * if(kind_1 = 'negator' OR (kind_1 = 'intensifier' AND kind_2 = 'negator'), -50, 100) AS amount
    FROM phrases WHERE kind = 'polar'
), scores AS (
    SELECT text, sum(greatest(least(amount, 1000000), -1000000))::BIGINT / (count(*) * 1000000) AS score
    FROM amounts GROUP BY text
)
SELECT t.*, coalesce(score, 0) AS sentiment_score,
    CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label
FROM input_rows t LEFT JOIN scores USING (text)
