SELECT * FROM hourly_gold
