SELECT time_s, vid, spd, xway, lane, dir, seg, pos, delivery_no FROM position_reports
