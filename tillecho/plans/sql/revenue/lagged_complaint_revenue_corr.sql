SELECT lag_days::INTEGER AS lag_days, count(revenue) AS n_days,
    nullif(corr(n_complaints, revenue), 'NaN') AS pearson_r
FROM range(-14, 15) lags(lag_days)
LEFT JOIN (
    SELECT r.day - c.day AS lag_days, n_complaints, revenue
    FROM daily_complaints c JOIN daily_revenue r ON abs(r.day - c.day) <= 14
) USING (lag_days)
GROUP BY lag_days
