"""A small sample feed with hand-calculated expected results."""

from milepost.reports import SpeedZone

FEED = """\
0,1,60,0,1,0,10,52800
5,10,80,0,2,0,11,58100
7,2,70,0,1,0,10,52900
12,3,95,1,4,1,11,58200
20,4,99,0,1,0,9,47600
30,1,61,0,1,0,11,58080
35,10,81,0,4,0,11,61600
37,2,80,0,1,0,11,58300
42,3,90,1,4,1,11,58090
50,4,99,0,1,0,13,68700
67,2,75,0,1,0,12,63400
1799,5,65,0,1,0,11,58400
1800,6,70,0,1,0,11,58500
1829,5,40,0,1,0,11,60000
1830,6,73,1,1,0,11,61000
3599,7,30,0,4,0,12,63500
3600,8,61,2,4,0,12,63600
3610,9,62,2,1,0,10,53000
10800,2,80,0,1,0,11,58600
""".splitlines()

ZONE = SpeedZone(speed_limit=60, window_s=1800, start_seg=10, end_seg=12)
SEGMENT = 11

# The first hour aggregates two expressways and counts vehicle 3 twice. Second 3600 falls in the next hour.
EXIT_COUNTS = sorted(["12,1,4,4", "3600,2,4,1"])

# Vehicle 1 averages 60.5 and is excluded. Vehicle 6 is attributed to its first expressway.
SPEEDERS = sorted(
    ["5,0,3,[ 2 - 5 - 10 ]", "1800,0,1,[ 6 ]", "3600,2,2,[ 8 - 9 ]", "10800,0,1,[ 2 ]"]
)

# Vehicle 6 is attributed to its last expressway. Vehicle 2 produces identical rows in two different hours.
AVERAGES = sorted(
    ["1,0,61", "2,0,80", "3,1,92", "5,0,52", "6,1,71", "10,0,80", "2,0,80"]
)

# Vehicles 2 and 10 tie at 80 after truncation; the tie is broken by the lowest vehicle ID.
FASTEST = sorted(["2,0,80", "3,1,92", "2,0,80"])
