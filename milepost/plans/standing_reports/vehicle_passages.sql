SELECT window_start, vid, time_s, xway, avg_spd FROM passages
