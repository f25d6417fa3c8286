"""Export-file ingest against a Python csv parse, and streaming jobs against their batch results."""

from __future__ import annotations

import csv
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, table_dir
from pyspark.sql import functions as F

from farelens.operators import cleaning as c
from farelens.operators import flows as fl
from farelens.operators import stations as s
from farelens.operators import temporal as t
from farelens.plans.ingest import ingest_export_files, read_export_lines
from farelens.schema import RAW_NAMES
from farelens.sources.export_files import HEADER_TEXT, ingest_export_lines
from farelens.sources.journeys import MISSING_TOKENS, read_journeys, table_path
from farelens.streaming import demand as sd
from farelens.streaming import ingest as si

INTS = {"downo", "EntTime", "ExTime", "FFare", "DFare"}


def python_ingest(pdf: pd.DataFrame):
    """Reference parse with the csv module, line by line."""
    accepted, rejected = [], []
    for name, g in pdf.groupby("file_name"):
        texts = {r.line_no: r.text[:-1] if r.text.endswith("\r") else r.text for r in g.itertuples()}
        ok = texts.get(1) == HEADER_TEXT
        for r in g.sort_values("line_no").itertuples():
            text = texts[r.line_no]
            if not ok:
                rejected.append((name, r.line_no, "bad_header"))
                continue
            if r.line_no == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != 16:
                rejected.append((name, r.line_no, "field_count"))
                continue
            row, bad = [], False
            for col, v in zip(RAW_NAMES, fields):
                v = None if v in MISSING_TOKENS else v
                if col in INTS and v is not None:
                    if not re.fullmatch(r"-?[0-9]+", v) or not -(2**31) <= int(v) < 2**31:
                        bad = True
                        break
                    v = int(v)
                row.append(v)
            if bad:
                rejected.append((name, r.line_no, "bad_integer"))
            else:
                accepted.append((name, r.line_no, *row))
    return accepted, rejected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ingest_matches_csv_module(spark, dataset):
    source = table_dir(dataset)
    accepted, rejected = ingest_export_lines(read_export_lines(spark, source))
    exp_acc, exp_rej = python_ingest(pd.read_parquet(table_path(source, "export_lines")))
    assert_same_rows([tuple(r) for r in accepted.collect()], exp_acc)
    assert_same_rows([(r.file_name, r.line_no, r.reason) for r in rejected.collect()], exp_rej)


def test_ingest_job_writes_both_outputs(spark, scratch):
    acc = ingest_export_files(spark, table_dir("sf0.001"), out_dir=os.path.join(scratch, "ingest"))
    assert acc.count() > 0
    quarantine = spark.read.parquet(os.path.join(scratch, "ingest", "quarantine"))
    assert set(quarantine.columns) == {"file_name", "line_no", "text", "reason"}


def _split_to_files(table: pa.Table, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files of interleaved rows, keeping its types."""
    os.makedirs(folder, exist_ok=True)
    index = np.arange(table.num_rows)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(index[i::parts]), path)
        paths.append(path)
    return paths


def test_stream_ingest_holds_lines_until_header(spark, scratch):
    source = table_dir("odd")
    pdf = pd.read_parquet(table_path(source, "export_lines"))
    lines = pq.read_table(table_path(source, "export_lines"))
    line_no = lines.column("line_no").to_numpy()
    # Data lines arrive first and every header arrives in the last file, so
    # every line must wait in the pending table until the end.
    headers = lines.filter(pa.array(line_no == 1))
    body = lines.filter(pa.array(line_no != 1))
    body_idx = np.arange(body.num_rows)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    state = os.path.join(scratch, "state")
    chunks = [body.take(body_idx[0::2]), body.take(body_idx[1::2]), headers]
    for i, chunk in enumerate(chunks):
        path = os.path.join(incoming, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        si.run_ingest(spark, incoming, state, max_files_per_trigger=1)
        if i < 2:
            assert si.accepted_rows(spark, state).count() == 0
            assert si.held_rows(spark, state).count() == sum(ch.num_rows for ch in chunks[: i + 1])
    exp_acc, exp_rej = python_ingest(pdf)
    assert_same_rows([tuple(r) for r in si.accepted_rows(spark, state).collect()], exp_acc)
    got_rej = [(r.file_name, r.line_no, r.reason) for r in si.quarantined_rows(spark, state).collect()]
    assert_same_rows(got_rej, exp_rej)
    assert si.held_rows(spark, state).count() == 0


def test_stream_aggregates_equal_batch_across_restarts(spark, scratch):
    source = table_dir("odd")
    table = pq.read_table(table_path(source, "journeys"))
    incoming = os.path.join(scratch, "journeys")
    paths = _split_to_files(table, os.path.join(scratch, "staged"), 4)
    os.makedirs(incoming)
    states = {name: os.path.join(scratch, name) for name in ("hourly", "od", "totals")}
    aggs = {"hourly": sd.hourly_counts, "od": sd.od_counts, "totals": sd.station_totals}
    for i, path in enumerate(paths):
        target = os.path.join(incoming, os.path.basename(path))
        os.link(path, target)
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
        if i % 2 == 1:
            # a stop and restart: each run processes what has arrived so far
            for name in aggs:
                sd.run_journey_aggregate(spark, incoming, states[name], aggs[name], max_files_per_trigger=1)
    for name in aggs:
        sd.run_journey_aggregate(spark, incoming, states[name], aggs[name], max_files_per_trigger=1)
    raw = read_journeys(spark, table_path(source, "journeys"))
    clean = c.clean_journeys(raw)
    rail = clean.filter(F.col("network") == "rail")
    assert_same_rows([tuple(r) for r in sd.hourly_result(spark, states["hourly"]).collect()],
                     [tuple(r) for r in t.hourly_demand(clean).collect()])
    assert_same_rows([tuple(r) for r in sd.od_result(spark, states["od"]).collect()],
                     [tuple(r) for r in fl.od_matrix(rail).collect()])
    batch_totals = s.station_features(rail).select("station", "total_departures", "total_arrivals", "total_demand")
    assert_same_rows([tuple(r) for r in sd.totals_result(spark, states["totals"]).collect()],
                     [tuple(r) for r in batch_totals.collect()])
