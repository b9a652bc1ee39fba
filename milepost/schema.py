"""Position report schema, with constants for road codes and units."""

from pyspark.sql.types import IntegerType, LongType, StructField, StructType

REPORT_SCHEMA = StructType(
    [
        StructField("time_s", LongType()),  # seconds since the epoch
        StructField("vid", LongType()),  # vehicle ID
        StructField("spd", IntegerType()),  # miles per hour
        StructField("xway", IntegerType()),  # expressway
        StructField("lane", IntegerType()),
        StructField("dir", IntegerType()),
        StructField(
            "seg", IntegerType()
        ),  # one-mile segment, counted from the west end
        StructField("pos", IntegerType()),  # feet from the west end
    ]
)
REPORT_FIELDS = tuple(REPORT_SCHEMA.names)
REPORT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in REPORT_SCHEMA
)

# Value columns for a given vehicle and timestamp. Conflicting reports are compared in this column order.
READING_FIELDS = ("spd", "xway", "lane", "dir", "seg", "pos")

ENTRY_LANE = 0
TRAVEL_LANES = (1, 2, 3)
EXIT_LANE = 4

EASTBOUND = 0
WESTBOUND = 1

N_SEGMENTS = 100
FEET_PER_MILE = 5280
MAX_SPEED = 100
# A mile in 30 seconds is 120 mph, which no vehicle reaches.
MIN_SECONDS_PER_MILE = 30
# Slightly above MAX_SPEED.
MAX_FEET_PER_SECOND = 150

REPORT_INTERVAL_S = 30
# Tolerate up to two consecutive missing reports when tracking a vehicle.
MAX_REPORT_GAP_S = 3 * REPORT_INTERVAL_S

MINUTE = 60
FIVE_MINUTES = 300
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400
