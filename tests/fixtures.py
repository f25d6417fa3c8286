"""Small hand-built journey tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from farelens.schema import RAW_NAMES, RAW_SCHEMA

# daytype, SubSystem, StartStn, EndStation, EntTime, ExTime
FOURTEEN = [
    ("Mon", "LUL", "A", "B", 400, 420),
    ("Mon", "LUL/NR", "A", "B", 570, 599),
    ("Tue", "NR/LRC", "A", "B", 590, 600),
    ("Tue", "DLR/NR", "B", "A", 1000, 1020),
    ("Wed", "LRC", "B", "C", 1170, 1199),
    ("Wed", "HEX", "A", "A", 1190, 1200),
    ("Thu", "TRAM", "D", "A", 1430, 1450),
    ("Thu", "XYZ", "D", "A", 280, 300),
    ("Fri", "LTB", "Bus", "Bus", 1450, 0),
    ("Fri", "LTB", "Bus", "Bus", 1380, 0),
    ("Sat", "LUL", "Unstarted", "A", 0, 500),
    ("Sat", "LUL", "A", "Unfinished", 500, 0),
    ("Sat", "NR", "Unstarted", "Unfinished", 0, 0),
    ("Sat", "TRAM", "A", "Not Applicable", 700, 0),
]

DOWNO = {"Sun": 1, "Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7}


def raw_rows(rows):
    """Full 16-column raw rows from (daytype, SubSystem, StartStn, EndStation, EntTime, ExTime)."""
    out = []
    for day, sub, start, end, ent, ex in rows:
        values = dict.fromkeys(RAW_NAMES)
        values.update(
            downo=DOWNO.get(day, 1), daytype=day, SubSystem=sub, StartStn=start, EndStation=end, EntTime=ent, ExTime=ex
        )
        out.append(tuple(values[n] for n in RAW_NAMES))
    return out


def raw_frame(spark, rows, partitions: int = 1):
    return spark.createDataFrame(raw_rows(rows), RAW_SCHEMA).repartition(partitions)
