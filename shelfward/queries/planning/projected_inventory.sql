SELECT * REPLACE (round(closing, 6) AS closing, round(lost, 6) AS lost) FROM daily_balances
