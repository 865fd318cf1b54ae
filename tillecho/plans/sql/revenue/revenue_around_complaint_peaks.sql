WITH peaks AS (
    SELECT day FROM revenue_vs_complaints
    WHERE n_complaints > (
        SELECT list_sort(list(n_complaints))[ceil(0.9 * count(*))::BIGINT] FROM revenue_vs_complaints)
)
SELECT offset_days::INTEGER AS offset_days, count(revenue) AS n_peaks, avg(revenue) AS mean_revenue,
    avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM revenue_vs_complaints) AS revenue_ratio
FROM range(-7, 8) offsets(offset_days)
LEFT JOIN (
    SELECT d.day - peaks.day AS offset_days, revenue
    FROM peaks JOIN revenue_vs_complaints d ON abs(d.day - peaks.day) <= 7
) USING (offset_days)
GROUP BY offset_days
