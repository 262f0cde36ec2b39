SELECT trip_year, trip_month, media_total_amount AS avg_total_amount FROM monthly_gold
