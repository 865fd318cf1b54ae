SELECT category, isodow(day)::INTEGER AS weekday, hour(parsed_date)::INTEGER AS hour, count(*) AS n_tweets,
    count(*) FILTER (is_complaint) AS n_complaints, n_complaints / n_tweets AS complaint_share
FROM tweet_history_facts WHERE day IS NOT NULL GROUP BY 1, 2, 3
