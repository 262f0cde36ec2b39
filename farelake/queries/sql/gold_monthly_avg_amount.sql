SELECT * FROM monthly_gold
