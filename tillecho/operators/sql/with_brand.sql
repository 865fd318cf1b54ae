SELECT t.*, priority, coalesce(brand, 'Unknown') AS brand, coalesce(category, 'Uncategorized') AS category,
    is_fallback
FROM input_rows t
LEFT JOIN (
    SELECT * FROM rule_matches(input_rows) QUALIFY priority = min(priority) OVER (PARTITION BY text)
) USING (text)
