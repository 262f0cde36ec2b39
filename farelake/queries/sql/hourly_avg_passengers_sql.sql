SELECT trip_hour, media_passenger_count AS avg_passenger_count FROM hourly_gold
