SELECT vid, xway, avg_spd FROM hourly_speeds WHERE seg = 50
