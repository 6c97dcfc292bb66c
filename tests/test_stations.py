"""Station name history on a few hand-made rows."""

import datetime as dt

from velotrack.operators import stations
from velotrack.schema import TRIP_SCHEMA


def trip(t, sid, sname, eid, ename):
    return (60, t, t, sid, sname, 40.5, -74.0, eid, ename, 40.6, -74.1, 7, "Subscriber", "1980", 1)


def test_name_history_cleans_and_counts(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 3, 10)
    rows = [
        trip(t1, 1, "Alder St ", 1, "Alder St"),        # round trip, one spelling after cleaning
        trip(t2, 2, None, 3, "Birch Ave"),               # start name missing
        trip(t2, 4, "Caf\u00e9 Corner", 4, "Cafe\u0301 Corner\t"),  # decomposed accent and a tab
        trip(t3, 4, "Caf\u00e9 Corner", 1, "Alder St"),
    ]
    got = {tuple(r) for r in stations.name_history(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == {
        (1, "Alder St", t1, t3, 2),
        (2, None, t2, t2, 1),
        (3, "Birch Ave", t2, t2, 1),
        (4, "Caf\u00e9 Corner", t2, t3, 2),
    }
