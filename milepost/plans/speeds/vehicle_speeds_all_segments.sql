SELECT hour_start, seg, vid, xway, last_time_s, n_reports, avg_spd FROM hourly_speeds
