"""Ready-to-run queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

A plan runs an analysis, job or stream on the tables in a data directory, using the standard parameters. Plans
that write output use a new directory under ``spark.checkpoint.dir`` and return the written data. If a plan can
be expressed in plain SQL, the equivalent query is stored next to it in a ``.sql`` file of the same name.
"""

from milepost.reports import SpeedZone

STANDARD_ZONE = SpeedZone(speed_limit=60, window_s=1800, start_seg=49, end_seg=51)
STANDARD_SEGMENT = 50
