"""Station influence against NumPy, and deliveries in any order of arrival."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from helpers import assert_same_rows, duck, table_dir

from farelens.plans import network as jobs
from farelens.plans.od import od_pair_totals
from farelens.sources.export_files import EXPORT_LINES_SCHEMA
from farelens.streaming import deliveries
from farelens.streaming.common import latest_snapshot

def test_influence_equals_the_leading_eigenvector(spark):
    source = table_dir("sf0.001")
    pairs = [tuple(r) for r in od_pair_totals(spark, source).collect()]
    names = sorted({s for p in pairs for s in p[:2]})
    at, flow = {s: k for k, s in enumerate(names)}, np.zeros((len(names),) * 2)
    for a, b, n in pairs:
        flow[at[b], at[a]] += n
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(names))
    values, vectors = np.linalg.eig(0.85 * flow + 0.15 / len(names))
    leading = np.abs(vectors[:, values.real.argmax()].real)
    found = {r.station: r.influence for r in jobs.station_influence(spark, source).collect()}
    assert found == pytest.approx(dict(zip(names, leading / leading.sum())), rel=1e-8)


def test_deliveries_in_any_order_and_with_stops(spark, scratch):
    rng, start = random.Random(3), datetime(2009, 11, 20, 8)
    minutes = [0, 59, 118, 178, 400, 459, 519, 900]  # made-up receipts; gaps of 60 minutes part deliveries
    lines = [(k, f"file{m % 5}", k, start + timedelta(minutes=m), "x") for k, m in enumerate(m for m in minutes for _ in range(3))]
    results = []
    for order in range(2):
        rng.shuffle(lines)
        source, state = f"{scratch}/{order}/in", f"{scratch}/{order}/state"
        for part in range(4):
            spark.createDataFrame(lines[part::4], EXPORT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if part % 2:  # a stop and a new start
                deliveries.follow_receipts(spark, source, state, max_files_per_trigger=1)
        found = deliveries.deliveries(latest_snapshot(spark, f"{state}/result", deliveries.RECEIPTS_SCHEMA)).collect()
        results.append(sorted(((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.files, r.lines) for r in found))
    assert results[0] == results[1] == [(0, 118, 3, 9), (178, 178, 1, 3), (400, 459, 2, 6), (519, 519, 1, 3), (900, 900, 1, 3)]


def test_deliveries_of_a_folder(spark):
    source = table_dir("sf0.01")
    assert os.path.exists(source)
    found = deliveries.export_delivery_sessions(spark, source).selectExpr("unix_micros(started_at)", "unix_micros(ended_at)", "files", "lines")
    expected = duck(source).sql(f"SELECT epoch_us(started_at), epoch_us(ended_at), files, lines FROM ({deliveries.EXPORT_DELIVERY_SESSIONS_SQL})")
    assert_same_rows(map(tuple, found.collect()), expected.fetchall())
