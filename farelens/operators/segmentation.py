"""Station segmentation: k-means, bisecting k-means, silhouette, profiles, archetypes.

Points are one row per station (z-scored structural features). MLlib seeds
the clustering; a few Lloyd refinement passes on DataFrames then make the
result a fixed point (every station nearest its own centroid, centroids the
member means). Centroids are at most ``k`` rows and travel as literals;
pairwise work (silhouette) joins each station to packed per-cluster member
blocks on an equi-key, so no cartesian product is ever planned.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.explain import assemble
from farelens.operators.regression import collect_stats, scaling_stats, standardize
from farelens.schema import MODEL_FEATURES

Z = tuple("z_" + f for f in MODEL_FEATURES)


def zscore_points(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Stations with ``z_`` columns over all of them (population sd, 0 replaced by 1)."""
    stats = collect_stats(scaling_stats(frame, features))
    return standardize(frame, stats, features)


def _sq_dist(center: Sequence[float], cols: Sequence[str] = Z) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center))


def assign(points: DataFrame, centers: Sequence[Sequence[float]], cols: Sequence[str] = Z) -> DataFrame:
    """Nearest centre per point (ties to the lower index), with its distance."""
    pairs = F.array(
        *[F.struct(_sq_dist(c, cols).alias("d2"), F.lit(i).alias("c")) for i, c in enumerate(centers)]
    )
    best = F.array_min(pairs)
    return points.withColumn("_best", best).select(
        "*", F.col("_best.c").alias("cluster"), F.sqrt(F.col("_best.d2")).alias("distance")
    ).drop("_best")


def lloyd_refine(points: DataFrame, centers: list[list[float]], k: int, cols: Sequence[str] = Z) -> tuple[DataFrame, list[list[float]]]:
    """Alternate assignment and member means until no station changes its cluster.

    ``points`` must hold at least ``k`` distinct points. Whenever a cluster is
    missing or empty, the point farthest from its centroid becomes a new one.
    """
    before = None
    while True:
        assigned = assign(points, centers, cols)
        moved = F.lit(True)
        if before is not None:
            was = F.array_min(F.array(*[F.struct(_sq_dist(c, cols).alias("d2"), F.lit(i).alias("c")) for i, c in enumerate(before)]))
            moved = was["c"] != F.col("cluster")
        sums = [F.avg(c).alias(c) for c in cols]
        rows = assigned.groupBy("cluster").agg(*sums, F.bool_or(moved).alias("moved")).orderBy("cluster").collect()
        means = [[float(r[c]) for c in cols] for r in rows]
        if len(means) < k:
            far = assigned.agg(F.max(F.struct("distance", *cols))).first()[0]
            before, centers = None, [*means, [float(far[c]) for c in cols]]
        elif any(r["moved"] for r in rows):
            before, centers = centers, means
        else:
            return assigned, centers


def _distinct_points(points: DataFrame, cols: Sequence[str]) -> int:
    return points.select(*cols).distinct().count()


def kmeans_fit(points: DataFrame, k: int = 4, seed: int = 42, cols: Sequence[str] = Z) -> tuple[DataFrame, list[list[float]]]:
    """MLlib k-means seeded, then refined to a fixed point. Returns (assigned, centres)."""
    k_eff = min(k, _distinct_points(points, cols))
    if k_eff <= 1:
        mean = [float(v or 0) for v in points.agg(*[F.avg(c) for c in cols]).first()]
        return assign(points, [mean], cols), [mean]
    data = assemble(points, cols)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=1e-4, featuresCol="features").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd_refine(points, centers, k_eff, cols)


def number_by_demand(assigned: DataFrame, demand: str = "total_demand") -> DataFrame:
    """Renumber clusters 0.. by ascending mean demand, ties by smallest member name."""
    order = assigned.groupBy("cluster").agg(F.avg(demand).alias("m"), F.min("station").alias("first"))
    w = Window.orderBy("m", "first")
    mapping = order.select("cluster", (F.row_number().over(w) - 1).cast("int").alias("new"))
    return assigned.join(mapping, "cluster").drop("cluster").withColumnRenamed("new", "cluster")


def kmeans_stations(points: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``station, cluster, distance`` plus the z columns and demand, clusters numbered by demand."""
    assigned, _ = kmeans_fit(points, k, seed)
    return number_by_demand(assigned)


def bisecting_stations(points: DataFrame, k: int = 4, seed: int = 42, cols: Sequence[str] = Z) -> DataFrame:
    """Divisive hierarchical clustering (bisecting k-means), numbered by demand."""
    k_eff = min(k, _distinct_points(points, cols))
    if k_eff < 2:
        return number_by_demand(kmeans_fit(points, k, seed, cols)[0])
    data = assemble(points, cols)
    model = BisectingKMeans(k=k_eff, seed=seed, featuresCol="features").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(data).drop("features").withColumnRenamed("prediction", "cluster")
    dist = F.sqrt(
        F.element_at(
            F.array(*[_sq_dist(c, cols) for c in centers]), F.col("cluster") + 1
        )
    )
    return number_by_demand(assigned.withColumn("distance", dist))


def elbow_curve(
    points: DataFrame, ks: Sequence[int] = range(2, 9), seed: int = 42, parallel: int = 4
) -> list[tuple[int, float]]:
    """Inertia (sum of squared distances to own centroid) of a fitted partition per k.

    The fits are independent and seeded, so they run as concurrent Spark jobs
    from a small thread pool; the result does not depend on their order.
    """
    n_distinct = _distinct_points(points, Z)

    def inertia(k: int) -> tuple[int, float]:
        if n_distinct < k:
            return int(k), 0.0
        assigned, _ = kmeans_fit(points, k, seed)
        value = assigned.agg(F.sum(F.col("distance") ** 2)).first()[0]
        return int(k), float(value or 0.0)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(inertia, list(ks)))


def choose_k(curve: Sequence[tuple[int, float]]) -> int:
    """The bend of an elbow curve: where it lies furthest below the straight line between its ends; of equal bends, the first."""
    (first, high), (last, low) = curve[0], curve[-1]
    below = {k: high + (low - high) * (k - first) / max(1, last - first) - inertia for k, inertia in curve}
    return max(below, key=lambda k: (below[k], -k))


def centroids(assigned: DataFrame, cols: Sequence[str] = Z) -> DataFrame:
    """Member means per cluster as an array column ``center``."""
    return assigned.groupBy("cluster").agg(F.array(*[F.avg(c) for c in cols]).alias("center"))


def silhouette(assigned: DataFrame, cols: Sequence[str] = Z, block_size: int = 2048) -> DataFrame:
    """Per station: (b − a) / max(a, b) with plain Euclidean distance; 0 in a singleton cluster.

    Members are packed per (cluster, block) into arrays of at most
    ``block_size`` points; every station joins the blocks of every cluster on
    an exploded equi-key, sums distances within the array with higher-order
    functions, and the partial sums are added per (station, cluster). No row
    per point pair is ever produced.
    """
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    pts = assigned.select("station", "cluster", vec.alias("v"))
    sizes = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    members = pts.join(sizes, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("station"), F.greatest(F.ceil(F.col("size") / block_size), F.lit(1)).cast("long"))
    )
    blocks = members.groupBy("cluster", "block").agg(F.collect_list("v").alias("vs"))
    ids = blocks.select(F.collect_set(F.struct("cluster", "block"))).scalar()
    expanded = pts.select("station", "cluster", "v", F.explode(ids).alias("key")).select(
        "station", "cluster", "v", F.col("key.cluster").alias("other"), F.col("key.block").alias("block")
    )
    joined = expanded.join(
        blocks.withColumnRenamed("cluster", "other"), ["other", "block"]
    )

    def dist(u: Column) -> Column:
        return F.sqrt(F.aggregate(F.zip_with(u, F.col("v"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))

    partial = joined.select(
        "station", "cluster", "other", F.aggregate(F.transform("vs", dist), F.lit(0.0), lambda acc, x: acc + x).alias("s")
    )
    per = partial.groupBy("station", "cluster", "other").agg(F.sum("s").alias("s")).join(
        sizes.withColumnRenamed("cluster", "other"), "other"
    )
    own = F.col("other") == F.col("cluster")
    mean_d = F.when(own, F.try_divide(F.col("s"), F.col("size") - 1)).otherwise(F.col("s") / F.col("size"))
    stats = per.groupBy("station", "cluster").agg(
        F.max(F.when(own, mean_d)).alias("a"),
        F.min(F.when(~own, mean_d)).alias("b"),
        F.max(F.when(own, F.col("size"))).alias("own_size"),
    )
    sil = (
        F.when(F.col("own_size") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(0.0))
        .otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    )
    return stats.select("station", F.col("cluster").cast("int"), sil.cast("double").alias("silhouette"))


PROFILE_FEATURES: tuple[str, ...] = (*MODEL_FEATURES, "total_demand", "am_peak_departures", "pm_peak_arrivals")


def cluster_profiles(frame: DataFrame, clusters: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Per cluster and feature: size, mean raw value, mean z-score and distinctiveness rank.

    z-scores use the mean and population sd over all stations of ``frame``.
    """
    z = zscore_points(frame, features)
    long = z.join(clusters.select("station", "cluster"), "station").select(
        "cluster",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), F.col("z_" + f).alias("z"))
                    for f in features
                ]
            )
        ),
    )
    agg = long.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).cast("long").alias("size"), F.avg("value").alias("mean_value"), F.avg("z").alias("mean_z")
    )
    w = Window.partitionBy("cluster").orderBy(F.desc(F.abs("mean_z")), F.asc("feature"))
    return agg.select(
        F.col("cluster").cast("int"), "feature", "size", "mean_value", "mean_z", F.row_number().over(w).cast("int").alias("distinct_rank")
    )


# Archetype signals: name -> (feature, sign) terms averaged into its score.
ARCHETYPE_SIGNALS: tuple[tuple[str, tuple[tuple[str, int], ...]], ...] = (
    ("Commuter origin", (("am_peak_departures", 1), ("imbalance_ratio", 1), ("pm_peak_arrivals", -1))),
    ("Destination hub", (("pm_peak_arrivals", 1), ("imbalance_ratio", -1))),
    ("Interchange", (("mode_diversity", 1), ("total_demand", 1))),
    ("Local stop", (("total_demand", -1), ("peak_ratio", -1), ("mode_diversity", -1))),
)


def label_archetypes(profiles: DataFrame) -> DataFrame:
    """Name each cluster by its highest archetype score; ties to the alphabetically first name."""
    wide = profiles.groupBy("cluster").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("mean_z"))).alias(f) for f in PROFILE_FEATURES]
    )
    scores = [
        F.struct(
            (-(sum(F.lit(float(sign)) * F.col(f) for f, sign in terms) / F.lit(float(len(terms))))).alias("neg"),
            F.lit(name).alias("archetype"),
        )
        for name, terms in ARCHETYPE_SIGNALS
    ]
    best = F.array_min(F.array(*scores))
    return wide.select(
        F.col("cluster").cast("int"), best["archetype"].alias("archetype"), (-best["neg"]).cast("double").alias("score")
    )


def representative_stations(assigned: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` members nearest each centroid."""
    w = Window.partitionBy("cluster").orderBy(F.asc("distance"), F.asc("station"))
    ranked = assigned.select("cluster", "station", "distance", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= n).select(F.col("cluster").cast("int"), "rank", "station", "distance")


def boundary_stations(assigned: DataFrame, n: int = 20, cols: Sequence[str] = Z) -> DataFrame:
    """Stations with the smallest gap between their nearest and second-nearest centroid."""
    cents = {int(r["cluster"]): [float(x) for x in r["center"]] for r in centroids(assigned, cols).collect()}
    ids = sorted(cents)
    if len(ids) < 2:
        return assigned.sparkSession.createDataFrame(
            [], "rank int, station string, nearest_cluster int, second_cluster int, gap double"
        )
    dists = F.array_sort(
        F.array(*[F.struct(F.sqrt(_sq_dist(cents[i], cols)).alias("d"), F.lit(i).alias("c")) for i in ids])
    )
    d = assigned.select("station", dists.alias("ds")).select(
        "station",
        F.col("ds")[0]["c"].alias("nearest_cluster"),
        F.col("ds")[1]["c"].alias("second_cluster"),
        (F.col("ds")[1]["d"] - F.col("ds")[0]["d"]).alias("gap"),
    )
    top = d.orderBy("gap", "station").limit(n)
    w = Window.orderBy("gap", "station")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "station",
        F.col("nearest_cluster").cast("int"),
        F.col("second_cluster").cast("int"),
        F.col("gap").cast("double"),
    )


def similar_stations(points: DataFrame, n: int = 5, cols: Sequence[str] = Z, block_size: int = 2048) -> DataFrame:
    """The ``n`` nearest other stations of each station by Euclidean distance, ties to the smaller name.

    Every station meets packed blocks of at most about ``block_size`` points and
    keeps its ``n`` nearest of each block, so no row per pair of stations is produced.
    """
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    pts = points.select("station", vec.alias("v"))
    count = -(-points.count() // block_size) or 1
    block = F.pmod(F.xxhash64("station"), F.lit(count)).cast("int")
    blocks = pts.groupBy(block.alias("block")).agg(F.collect_list(F.struct("station", "v")).alias("others"))
    met = pts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(blocks, "block")

    def peer(other: Column) -> Column:
        squares = F.zip_with(other["v"], F.col("v"), lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
        return F.struct(distance.alias("distance"), other["station"].alias("similar_station"))

    others = F.filter("others", lambda other: other["station"] != F.col("station"))
    near = met.select("station", F.inline(F.slice(F.array_sort(F.transform(others, peer)), 1, n)))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("distance", "similar_station"))
    return near.withColumn("rank", rank).where(F.col("rank") <= n).select("station", "rank", "similar_station", "distance")
