SELECT * EXCLUDE (batch_day) FROM daily_facts WHERE batch_day = DATE '2024-03-18'
