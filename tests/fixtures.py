"""Small hand-made inputs with boundary rows, shared by the tests.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from fleetlake.schemas import BRONZE_TABLE_DDL

DAY = datetime(2025, 10, 27, tzinfo=timezone.utc)


def _t(hms: str) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY + timedelta(hours=h, minutes=m, seconds=s)


# (row, time, vehicle_id, line, latitude, longitude, speed, lag seconds, sentido)
BOUNDARY = [
    ("r1", "08:00:00", "v1", "22", -22.9, -43.3, 0.0, 10, "ida"),
    ("r2", "08:00:00", "v1", "22", -22.91, -43.31, 10.0, 40, "ida"),
    ("r3", "08:01:00", "v1", "22", -22.9, -43.3, 20.0, 5, "ida"),
    ("r4", "08:02:00", "v1", "22", -22.9, -43.3, 0.0, 5, "ida"),
    ("r5", "11:59:59", "v2", "22", -23.0, -43.8, 50.0, 3659, "volta"),
    ("r6", "06:00:00", "v2", "22", -22.7, -43.1, 0.0, 3660, "volta"),
    ("r7", "12:00:00", "v3", "35", -22.8, -43.2, 40.0, 30, "ida"),
    ("r8", "12:00:00", "v3", "35", 0.0, 0.0, 30.0, 1, "ida"),
    ("r9", "12:00:00", "v3", "35", -22.8, -43.2, 15.0, None, "ida"),
    ("r10", "18:00:00", "v4", "50", -22.8, -43.2, None, 5, None),
    ("r11", "23:59:59", "v4", "50", -22.8, -43.2, -1.0, 5, "IDA"),
    ("r12", "05:59:59", "v5", "0", -22.8, -43.2, 80.0, 5, "volta"),
    ("r13", "00:00:00", "v6", None, -22.8, -43.2, 121.0, 5, "volta"),
    ("r14", "17:59:59", None, "35", -22.8, -43.2, 81.0, 5, "volta"),
    ("r15", "09:00:00", "v7", "22", None, -43.2, 10.0, 5, "ida"),
    ("r16", "09:00:00", "v8", "22", 95.0, -43.2, 10.0, 5, "ida"),
]


def boundary_rows():
    rows = []
    for name, hms, vid, line, lat, lon, speed, lag, sentido in BOUNDARY:
        ts = _t(hms)
        gps = None if lag is None else int((ts - timedelta(seconds=lag)).timestamp() * 1000)
        raw = '{"row": "%s"}' % name
        rows.append((ts, vid, line, lat, lon, speed, gps, "P" + name, sentido, "route", raw,
                     "landing/f/bus_consolidated_20251027_120000.csv"))
    return rows


def boundary_bronze(spark):
    return spark.createDataFrame(boundary_rows(), BRONZE_TABLE_DDL)
