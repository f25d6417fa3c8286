"""Hard negatives for training embeddings: rows of another label that come close to a row's own positives.

Every score is an exact inner product of integers, read from tables. For each
group of eight dimensions, a table holds the sums of all subsets of an anchor's
components. The bits that other vectors have at one binary place are the
numbers of their subsets, so a score is the sum of shifted table entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import checkpointed

SCALE = 256
#: Scaled components beyond this size count as this, so that all scores fit 64 bits.
LIMIT = 1 << 27
#: Anchors and rows that one task scores against each other.
ANCHORS = 2048
ROWS = 8192
#: Anchors whose tables are used at once; they stay in the processor's cache.
TABLES = 128


def integers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled whole components, a row for each vector; missing ones at its end are 0."""
    lists = vectors.combine_chunks()
    size = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(lists), -(-width // 8) * 8), np.int64)
    values = np.clip(np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64)), -LIMIT, LIMIT)
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of it, the sums of the anchors' components."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    out = np.zeros((len(parts), 256, len(anchors)), np.int64)
    for k in range(8):
        out[:, 1 << k : 2 << k] = out[:, : 1 << k] + parts[:, k, None]
    return out


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """For each binary place of two's complement, from the sign down, the bits of each group of eight dimensions as a byte."""
    places = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1).bit_length() + 1
    return np.stack([np.packbits((rows >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(places - 1, -1, -1)])


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors, a line for each anchor."""
    most = int(np.abs(anchors).sum(1).max(initial=0)) * int(np.abs(rows).max(initial=0))
    kind = np.int32 if 2 * most + 2 < 1 << 31 else np.int64
    planes, out = bit_planes(rows), np.empty((len(anchors), len(rows)), kind)
    for a in range(0, len(anchors), TABLES):
        tables = subset_sums(anchors[a : a + TABLES]).astype(kind)
        for b in range(0, len(rows), 512):
            bits = planes[:, :, b : b + 512]
            total = np.zeros((bits.shape[2], tables.shape[2]), kind)
            entry = np.empty_like(total)
            for place, groups in enumerate(bits):
                total += total
                for table, subset in zip(tables, groups):
                    np.take(table, subset, axis=0, out=entry, mode="clip")
                    if place:
                        total += entry
                    else:  # the sign
                        total -= entry
            out[a : a + TABLES, b : b + 512] = total.T
    return out


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def values_of(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The whole components of anchors and rows, equally many."""
    width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (anchors, rows))
    return integers(anchors["embedding"], width), integers(rows["embedding"], width)


def find_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor, the best of some other rows with its label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        own, other = values_of(anchors, rows)
        for label in np.unique(column(anchors, "label")):
            a, r = np.flatnonzero(column(anchors, "label") == label), np.flatnonzero(column(rows, "label") == label)
            score = scores(own[a], other[r])
            best = np.argsort(-score, axis=1, kind="stable")[:, : count + 1]  # of equal scores, the smaller id
            line = np.repeat(np.arange(len(a)), best.shape[1])
            found.append((column(anchors, "vec_id")[a][line], column(rows, "vec_id")[r][best.ravel()], score[line, best.ravel()]))
        anchor, positive, score = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        kept = anchor != positive
        return pa.table({"anchor_id": anchor[kept], "positive_id": positive[kept], "positive_score": score[kept]})

    return run


def find_negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive, the best of some rows with other labels whose score is in the range below the positive's."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        own, other = values_of(anchors, rows)
        labels, ids = column(rows, "label"), column(rows, "vec_id")
        for a in range(0, anchors.num_rows, TABLES):
            for score, anchor in zip(scores(own[a : a + TABLES], other), anchors.slice(a, TABLES).drop(["embedding"]).to_pylist()):
                others = np.flatnonzero(labels != anchor["label"])
                order = others[np.argsort(-score[others], kind="stable")]
                ranked = -score[order].astype(np.int64)
                for p in anchor["positives"]:
                    first = np.searchsorted(ranked, -(high * p["positive_score"] // 100))
                    for k in order[first : first + count]:
                        if 100 * int(score[k]) >= low * p["positive_score"]:
                            found.append((anchor["vec_id"], p["positive_id"], ids[k], p["positive_score"], score[k]))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(dict(zip(names, np.array(found, np.int64).reshape(-1, len(names)).T)))

    return run


def in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare all anchors with all rows, a bounded block of each at a time."""
    across, down = (-(-t.count() // size) or 1 for t, size in ((anchors, ANCHORS), (rows, ROWS)))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    every = [F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in (across, down)]
    anchors = anchors.withColumn("across", block(across)).withColumn("down", every[1])
    rows = rows.withColumn("down", block(down)).withColumn("across", every[0])

    def run(one: pa.Table, two: pa.Table) -> pa.Table:
        return compare(one.drop(["across", "down"]), two.drop(["across", "down"]))

    return anchors.groupBy("across", "down").cogroup(rows.groupBy("across", "down")).applyInArrow(run, schema)


def first_of(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    """The best ``count`` rows of each group with their ``rank``; of equal scores, the smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: ``rank`` 1 to ``negatives`` by falling score.

    ``vectors`` has integer ``vec_id`` and ``label``, and ``embedding``, a list of numbers;
    ``anchors`` is the condition that makes a row an anchor. Scores are inner products of
    components times 256, rounded down. Positives are the other rows of the same label with the
    highest scores. Negatives have another label and a score from ``low`` to ``high`` percent of
    the positive's. Of equal scores, the smaller id comes first. Rows take no part if their id,
    label or vector is null, or a component is null or not finite. Of rows with equal
    ids, the one with the least label and vector counts. Missing components of shorter vectors are 0.
    """
    usable = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    rows = rows.agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
    rows = checkpointed(rows.select("vec_id", "row.label", "row.embedding"))
    chosen = rows.where(anchors)
    found = in_blocks(chosen, rows, find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = first_of(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    best = best.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    chosen = checkpointed(chosen.join(best, "vec_id"))
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = in_blocks(chosen, rows, find_negatives(negatives, low, high), schema)
    found = first_of(found, ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
