SELECT DISTINCT time_s, vid, spd, xway, lane, dir, seg, pos FROM valid_lines
