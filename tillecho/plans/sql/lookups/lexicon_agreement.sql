SELECT verdict, sentiment_label, count(*) AS n_examples,
    count(*) / sum(count(*)) OVER (PARTITION BY verdict) AS verdict_share,
    count(*) / sum(count(*)) OVER (PARTITION BY sentiment_label) AS label_share
FROM judged_tweets GROUP BY verdict, sentiment_label
