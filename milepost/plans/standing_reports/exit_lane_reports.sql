SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM reports WHERE lane = 4
