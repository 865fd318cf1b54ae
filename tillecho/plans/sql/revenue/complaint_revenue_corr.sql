SELECT count(*) AS n_days, nullif(corr(n_complaints, revenue), 'NaN') AS pearson_r FROM revenue_vs_complaints
