SELECT * FROM hourly_facts WHERE avg_speed_mph > 0 AND avg_speed_mph < 35
