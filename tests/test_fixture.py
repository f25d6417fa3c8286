"""The 14-row journey fixture: cleaning, station features, audits, time grids and corridors."""

from __future__ import annotations

import pytest
from fixtures import FOURTEEN, raw_frame
from pyspark.sql import functions as F

from farelens.operators import cleaning as c
from farelens.operators import flows as fl
from farelens.operators import quality as q
from farelens.operators import stations as s
from farelens.operators import temporal as t


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, FOURTEEN, partitions=3)


def test_modes_hours_periods(raw):
    clean = c.clean_journeys(raw)
    got = sorted((r.StartStn, r.EndStation, r.EntTime, r.mode, r.journey_hour, r.period) for r in clean.collect())
    expected = sorted(
        [
            ("A", "B", 400, "Underground", 7, "AM peak"),
            ("A", "B", 570, "Underground", 9, "AM peak"),
            ("A", "B", 590, "National Rail", 10, "Off-peak"),
            ("B", "A", 1000, "DLR", 17, "PM peak"),
            ("B", "C", 1170, "Overground", 19, "PM peak"),
            ("A", "A", 1190, "Heathrow Express", 20, "Off-peak"),
            ("D", "A", 1430, "Tram", 0, "Night"),
            ("D", "A", 280, "Other", 5, "Off-peak"),
            ("Bus", "Bus", 1450, "Bus", 24, "Night"),
            ("Bus", "Bus", 1380, "Bus", 23, "Night"),
        ]
    )
    assert got == expected


def test_station_features(raw):
    st = s.station_features(c.rail_journeys(raw))
    rows = {r.station: r for r in st.collect()}
    exp = {
        "A": (4, 4, 8, 2, 0, 0, 1, 0.375, 0.0, 3, "Underground"),
        "B": (2, 3, 5, 0, 2, 2, 0, 0.0, -0.2, 2, "DLR"),
        "C": (0, 1, 1, 0, 0, 0, 1, 1.0, -1.0, 0, "DLR"),
        "D": (2, 0, 2, 0, 0, 0, 0, 0.0, 1.0, 2, "Other"),
    }
    assert set(rows) == set(exp)
    for name, e in exp.items():
        r = rows[name]
        got = (
            r.total_departures, r.total_arrivals, r.total_demand, r.am_peak_departures, r.am_peak_arrivals,
            r.pm_peak_departures, r.pm_peak_arrivals, r.peak_ratio, r.imbalance_ratio, r.mode_diversity, r.dominant_mode,
        )
        assert got[:7] == e[:7]
        assert got[7] == pytest.approx(e[7]) and got[8] == pytest.approx(e[8])
        assert got[9:] == e[9:]
    a = rows["A"]
    assert (a.mode_share_underground, a.mode_share_national_rail, a.mode_share_heathrow_express) == (0.5, 0.25, 0.25)
    assert rows["B"].mode_share_dlr == 0.5 and rows["B"].mode_share_overground == 0.5
    assert rows["D"].mode_share_tram == 0.5 and rows["D"].mode_share_other == 0.5
    assert all(getattr(rows["C"], col) == 0.0 for col in st.columns if col.startswith("mode_share_"))


def test_cleaning_audit(raw):
    audit = {r.item: r["count"] for r in c.cleaning_audit(raw).collect()}
    assert audit == {
        "unstarted": 2, "unfinished": 2, "not_applicable": 1, "removed": 4, "remaining": 10, "bus": 2, "rail": 8,
    }


def test_raw_checks(raw):
    assert q.raw_summary(raw).first().issue_hits == 7
    z = q.zero_time_audit(raw).first()
    assert (z.ent_zero, z.ex_zero, z.ex_zero_bus, z.ex_zero_non_bus) == (2, 5, 2, 3)


def test_time_grids(raw):
    clean = c.clean_journeys(raw)
    hourly = t.hourly_demand(clean)
    weekday = t.weekday_demand(clean)
    assert hourly.count() == 72 and weekday.count() == 21
    assert hourly.agg(F.sum("count")).first()[0] == 9
    assert weekday.agg(F.sum("count")).first()[0] == 10
    sunday_raw = {r.daytype: r["count"] for r in q.weekday_counts(raw).collect()}
    assert sunday_raw["Sun"] is None
    sunday_clean = weekday.filter(F.col("daytype") == "Sun").agg(F.sum("count")).first()[0]
    assert sunday_clean == 0


def test_corridors_min_total_one(raw):
    cor = fl.corridors(fl.od_matrix(c.rail_journeys(raw)))
    top = fl.top_imbalanced_corridors(cor, min_total=1)
    got = {(r.StartStn, r.EndStation): (r.total, r.imbalance) for r in top.collect()}
    assert got == {("A", "B"): (4, 3.0), ("A", "A"): (2, 1.0)}
    one_way = {(r.StartStn, r.EndStation) for r in cor.filter(F.col("imbalance").isNull()).collect()}
    assert one_way == {("B", "C"), ("D", "A")}
