SELECT today.day, count(*) AS n_days, avg(d.revenue) AS mean_revenue, avg(d.n_complaints) AS mean_complaints,
    CASE WHEN count(*) >= 7 THEN nullif(corr(d.n_complaints, d.revenue), 'NaN') END AS pearson_r
FROM revenue_vs_complaints today JOIN revenue_vs_complaints d ON today.day - d.day BETWEEN 0 AND 27
GROUP BY today.day
