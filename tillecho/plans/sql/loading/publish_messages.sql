SELECT * EXCLUDE (gender_predicted, parsed_date) FROM backfill_fact_sales
