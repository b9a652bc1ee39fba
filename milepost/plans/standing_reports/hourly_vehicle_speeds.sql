SELECT hour_start, vid, xway, last_time_s, n_reports, avg_spd FROM hourly_speeds WHERE seg = 50
