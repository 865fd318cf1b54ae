SELECT * FROM daily_revenue JOIN daily_complaints USING (day)
