-- Every distinct text with every rule that matches it, found by trying each term.
WITH terms AS (
    SELECT priority, unnest(substrings) AS term, '' AS opening, '' AS closing FROM brand_rules
    UNION ALL
    SELECT priority, unnest(words), '(^|[^\pL\pN_])', '($|[^\pL\pN_])' FROM brand_rules
    UNION ALL
    SELECT priority, unnest(word_starts), '(^|[^\pL\pN_])', '' FROM brand_rules
), candidates AS MATERIALIZED (
    SELECT text, lowered, terms.*
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM input_rows)
    JOIN terms ON term <> '' AND contains(lowered, string_split(term, '~')[1])
)
SELECT DISTINCT text, priority, brand, category, is_fallback
FROM candidates JOIN brand_rules USING (priority)
WHERE CASE
    -- The plain cases need no regular expression, which is slow to compile for each row.
    WHEN NOT contains(term, '~') AND (opening = '' OR contains(' ' || lowered || ' ', ' ' || term || ' ')) THEN true
    ELSE regexp_matches(lowered, opening || replace(regexp_escape(term), '\~', '[\s\v\x85\pZ]*') || closing) END
