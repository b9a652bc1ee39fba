SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM reports WHERE dir = 0 AND seg BETWEEN 49 AND 51
