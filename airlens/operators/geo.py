"""Geographic operators: K-means regions, the elbow, density clusters and
nearest places.

K-means runs in MLlib on the distinct coordinate points weighted by their
number of readings: the same objective as one point per reading, on far
fewer rows.  Points are hash-partitioned to a count set by their number and
sorted before fitting, so a fit does not depend on how the input was split.

Nearest places are a grid join: points and places are bucketed by cell and
only neighbouring cells meet.  Density clusters use a grid whose cells are
cliques; links between neighbouring cells come from a dual-tree refinement
of point boxes, and connected components from iterated joins (large-star /
small-star), each level and round checkpointed.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from airlens.session import shared_dir

EARTH_RADIUS_KM = 6371.0


# --------------------------------------------------------------------------
# K-means
# --------------------------------------------------------------------------


def weighted_points(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distinct non-NULL points with their row count as ``weight``."""
    return (
        df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .groupBy(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


POINTS_PER_FIT_PARTITION = 200_000


class FitPoints:
    """Weighted points prepared once for any number of K-means fits.

    The points are hash-partitioned to a count derived from their number
    (about 200k points per partition) and sorted within partitions, so a
    fit does not depend on how the input was split, then persisted.  Use as
    a context manager to release them.
    """

    def __init__(self, points: DataFrame) -> None:
        counted = points.persist(StorageLevel.MEMORY_AND_DISK)
        n = counted.count()
        parts = max(1, math.ceil(n / POINTS_PER_FIT_PARTITION))
        assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
        ordered = counted.repartition(parts, "latitude", "longitude").sortWithinPartitions("latitude", "longitude")
        self.features = assembler.transform(ordered).persist(StorageLevel.MEMORY_AND_DISK)
        self.features.count()
        counted.unpersist()
        self.n_points = n

    def fit(self, k: int, seed: int) -> KMeansModel | None:
        """Fit K-means (Euclidean in raw degrees); None when there are no points."""
        if self.n_points == 0:
            return None
        km = KMeans(k=k, seed=seed, featuresCol="features", weightCol="weight", predictionCol="cluster")
        return km.fit(self.features)

    def fit_many(self, ks: list[int], seed: int, parallel: int = 8) -> dict[int, KMeansModel]:
        """Fit one model per ``k``; the fits are independent Spark jobs.

        They are submitted from a small thread pool so their many short jobs
        overlap and keep the cluster busy; each fit's result does not depend
        on the others or on the order.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
            models = list(pool.map(lambda k: self.fit(k, seed), ks))
        return dict(zip(ks, models))

    def close(self) -> None:
        self.features.unpersist()

    def __enter__(self) -> "FitPoints":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit K-means on weighted points (Euclidean in raw degrees)."""
    with FitPoints(points) as prepared:
        return prepared.fit(k, seed)


def assign_clusters(
    df: DataFrame, models: dict[str, KMeansModel], lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Add one nearest-centre label column per model; NULL coordinates get NULL.

    ``models`` maps label names to fitted models, None where no points were
    fitted, so that there is no centre to be nearest to.  Every row is
    labelled in place, without a shuffle.
    """
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    point = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in (lat, lon)])
    out = df.withColumn("_point", array_to_vector(point))
    for label, model in models.items():
        if model is None:
            out = out.withColumn(label, F.lit(None).cast("int"))
        else:
            out = model.copy().setFeaturesCol("_point").setPredictionCol(label).transform(out)
            out = out.withColumn(label, F.when(known, F.col(label)))
    return out.drop("_point")


def geo_kmeans(df: DataFrame, k: int, seed: int, label: str = "cluster_id") -> DataFrame:
    """One K-means label per row of ``df`` from a fit on its coordinates."""
    model = fit_kmeans(weighted_points(df), k, seed)
    return assign_clusters(df, {label: model})


def sweep_costs(spark: SparkSession, prepared: FitPoints, ks: range, seed: int) -> DataFrame:
    """``(k, wcss)``: training cost of one fit per ``k`` on prepared points."""
    models = prepared.fit_many(list(ks), seed)
    rows = [(k, float(models[k].summary.trainingCost)) for k in ks if models[k] is not None]
    return spark.createDataFrame(rows, "k INT, wcss DOUBLE")


def wcss_sweep(
    spark: SparkSession, df: DataFrame, ks: range = range(2, 11), seed: int = 1
) -> DataFrame:
    """Training cost (within-cluster sum of squares) of one fit per ``k``.

    The weighted points are prepared once for all fits; the costs equal
    those of fitting one point per row.
    """
    with FitPoints(weighted_points(df)) as prepared:
        return sweep_costs(spark, prepared, ks, seed)


def elbow_k(curve: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Knee of a convex, decreasing cost curve per group (Kneedle, S = 1).

    ``curve`` has ``k`` and ``wcss``.  Both are scaled to [0, 1];
    ``d = 1 - y - x``.  Walking in ``k`` order from the first local maximum
    of ``d``, a local maximum sets the threshold ``d - mean step of x`` and a
    local minimum resets it to 0; the knee is the latest maximum when the
    next ``d`` falls below the threshold.  Endpoints compare with themselves
    (extrema are non-strict).  Returns one row per group with ``elbow_k``
    (NULL when there is no knee) and ``best_d_k``, the ``k`` of the largest
    ``d``, as a fallback.  The windows run over the tiny curve table.
    """
    group = group or []
    part = Window.partitionBy(*group) if group else Window.partitionBy()
    ordered = part.orderBy("k")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x_min, x_max = F.min("k").over(part), F.max("k").over(part)
    y_min, y_max = F.min("wcss").over(part), F.max("wcss").over(part)
    n = F.count(F.lit(1)).over(part)
    scaled = curve.select(
        *group,
        "k",
        "wcss",
        F.try_divide((F.col("k") - x_min).cast("double"), (x_max - x_min).cast("double")).alias("_x"),
        F.try_divide(F.col("wcss") - y_min, y_max - y_min).alias("_y"),
        (x_max - x_min).alias("_xspan"),
        (y_max - y_min).alias("_yspan"),
        n.alias("_n"),
    ).withColumn("_d", F.lit(1.0) - F.col("_y") - F.col("_x"))
    prev_d = F.coalesce(F.lag("_d").over(ordered), F.col("_d"))
    next_d = F.coalesce(F.lead("_d").over(ordered), F.col("_d"))
    flagged = (
        scaled.withColumn("_is_max", (F.col("_d") >= prev_d) & (F.col("_d") >= next_d))
        .withColumn("_is_min", (F.col("_d") <= prev_d) & (F.col("_d") <= next_d))
        .withColumn("_next_d", F.lead("_d").over(ordered))
        .withColumn("_pos", F.row_number().over(ordered))
    )
    # Mean step of the scaled x is 1 / (n - 1) for any sorted k.
    threshold_at = F.when(F.col("_is_min"), F.lit(0.0)).when(
        F.col("_is_max"), F.col("_d") - F.try_divide(F.lit(1.0), (F.col("_n") - 1).cast("double"))
    )
    walked = (
        flagged.withColumn("_thr_here", threshold_at)
        .withColumn("_threshold", F.last("_thr_here", ignorenulls=True).over(upto))
        .withColumn("_cand", F.last(F.when(F.col("_is_max"), F.col("k")), ignorenulls=True).over(upto))
        .withColumn("_first_max", F.min(F.when(F.col("_is_max"), F.col("_pos"))).over(part))
    )
    hits = walked.filter(
        (F.col("_pos") >= F.col("_first_max"))
        & F.col("_next_d").isNotNull()
        & (F.col("_next_d") < F.col("_threshold"))
        & (F.col("_xspan") > 0)
        & (F.col("_yspan") > 0)
    )
    first_hit = hits.groupBy(*group).agg(F.min_by("_cand", "_pos").alias("elbow_k"))
    best = (
        scaled.filter(F.col("_yspan") > 0)
        .groupBy(*group)
        .agg(F.max_by("k", F.struct(F.col("_d"), -F.col("k"))).alias("best_d_k"))
    )
    if group:
        groups = curve.select(*group).distinct()
        return groups.join(first_hit, on=group, how="left").join(best, on=group, how="left")
    return first_hit.select("elbow_k", best.select("best_d_k").scalar().alias("best_d_k"))


# --------------------------------------------------------------------------
# Connected components and density clusters
# --------------------------------------------------------------------------


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: ``(node, component)``.

    ``edges`` has comparable ``src`` and ``dst``; the component is its
    smallest node.  Alternates large-star and small-star (Kiveris et al.,
    2014) until the edge set stops changing; each round is checkpointed to
    the shared folder so lineage stays short and a lost executor only
    repeats one round.  Every edge is held once, from its larger node.
    """
    shared_dir(edges.sparkSession)

    def state(e: DataFrame):
        # Edges are distinct, so their number and hashes tell two sets apart.
        return e.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src"))
        ).first()

    e = edges.filter(F.col("src") != F.col("dst"))
    e = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before, after = None, state(e)
    while before != after:
        # Large star: connect every larger neighbour of u to u's smallest.
        m = _both_ways(e).groupBy("src").agg(F.min("dst").alias("m"))
        m = m.select(F.col("src").alias("dst"), F.least("src", "m").alias("m"))
        large = e.join(m, on="dst").select("src", F.col("m").alias("dst"))
        # Small star: connect u and its smaller neighbours to the smallest.
        m = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = large.join(m, on="src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        small = small.filter(F.col("src") != F.col("dst")).unionByName(m.withColumnRenamed("m", "dst"))
        e = small.distinct().checkpoint()
        before, after = after, state(e)
    return _both_ways(e).groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("node"), F.least("src", "m").alias("component")
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


MAX_REFINE_LEVELS = 30
# Two nodes whose point counts multiply to at most this are compared point
# by point instead of being split further: a bounded amount of work.
DIRECT_PAIRS = 256


def _box_distances(a: str, b: str) -> tuple[Column, Column]:
    """Squared smallest and largest distance between two bounding boxes."""

    def axis(lo: str, hi: str) -> tuple[Column, Column]:
        near = F.greatest(F.lit(0.0), F.col(f"{a}.{lo}") - F.col(f"{b}.{hi}"), F.col(f"{b}.{lo}") - F.col(f"{a}.{hi}"))
        far = F.greatest(F.abs(F.col(f"{a}.{hi}") - F.col(f"{b}.{lo}")), F.abs(F.col(f"{b}.{hi}") - F.col(f"{a}.{lo}")))
        return near, far

    ny, fy = axis("ylo", "yhi")
    nx, fx = axis("xlo", "xhi")
    return ny * ny + nx * nx, fy * fy + fx * fx


def _cell(coordinate: str, side: float) -> Column:
    """Number of the grid cell; a coordinate beyond 64-bit cells is its own cell."""
    at = F.col(coordinate) / F.lit(float(side))
    return F.when(F.abs(at) < F.lit(2.0**62), F.floor(at).cast("double")).otherwise(F.col(coordinate))


def _nodes(points: DataFrame, side: float, level: int) -> DataFrame:
    """Quadtree nodes at ``level`` inside each top cell: key, parent key, box."""
    h = side / (2**level)
    return (
        points.select(
            "cy",
            "cx",
            _cell("latitude", h).alias("iy"),
            _cell("longitude", h).alias("ix"),
            _cell("latitude", 2 * h).alias("piy"),
            _cell("longitude", 2 * h).alias("pix"),
            "latitude",
            "longitude",
        )
        .groupBy("cy", "cx", "iy", "ix", "piy", "pix")
        .agg(
            F.min("latitude").alias("ylo"),
            F.max("latitude").alias("yhi"),
            F.min("longitude").alias("xlo"),
            F.max("longitude").alias("xhi"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            F.struct("cy", "cx", "iy", "ix").alias("key"),
            F.struct("cy", "cx", F.col("piy").alias("iy"), F.col("pix").alias("ix")).alias("parent"),
            F.struct("ylo", "yhi", "xlo", "xhi", "n").alias("box"),
        )
    )


def _direct_links(pairs: DataFrame, celled: DataFrame, side: float, level: int, eps2: float) -> DataFrame:
    """Top-cell pairs linked by comparing the points of node pairs at ``level``."""
    h = side / (2**level)
    keyed = celled.select(
        F.struct(
            "cy",
            "cx",
            _cell("latitude", h).alias("iy"),
            _cell("longitude", h).alias("ix"),
        ).alias("key"),
        "latitude",
        "longitude",
    )
    a_pts = keyed.select(F.col("key").alias("a"), F.col("latitude").alias("la"), F.col("longitude").alias("oa"))
    b_pts = keyed.select(F.col("key").alias("b"), F.col("latitude").alias("lb"), F.col("longitude").alias("ob"))
    close = (F.col("la") - F.col("lb")) ** 2 + (F.col("oa") - F.col("ob")) ** 2 <= F.lit(eps2)
    return pairs.select("a", "b", "top").join(a_pts, on="a").join(b_pts, on="b").filter(close).select("top")


def _cell_edges(celled: DataFrame, eps: float, side: float, reach: int) -> DataFrame:
    """Pairs of top cells holding two points within ``eps`` of each other.

    Dual-tree refinement instead of comparing every point pair of two
    cells: two nodes are linked when even the farthest corners of their
    point boxes are within ``eps``, dropped when the nearest sides are
    beyond it, and otherwise both are split into their quadtree children.
    A pair of top cells stops refining as soon as one link is found.  Node
    pairs with few points (at most ``DIRECT_PAIRS`` point pairs), and any
    left after ``MAX_REFINE_LEVELS``, compare their points directly.
    """
    eps2 = eps * eps
    level0 = _nodes(celled, side, 0).select("key", "box")
    offsets = F.explode(
        F.array(
            *[
                F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                for dy in range(-reach, reach + 1)
                for dx in range(-reach, reach + 1)
                if (dy, dx) > (0, 0)
            ]
        )
    )
    shifted = level0.select(F.col("key").alias("b"), F.col("box").alias("b_box"), offsets.alias("o")).select(
        "b",
        "b_box",
        F.struct(
            (F.col("b.cy") - F.col("o.dy")).alias("cy"),
            (F.col("b.cx") - F.col("o.dx")).alias("cx"),
            (F.col("b.cy") - F.col("o.dy")).alias("iy"),
            (F.col("b.cx") - F.col("o.dx")).alias("ix"),
        ).alias("a"),
    )
    pairs = level0.select(F.col("key").alias("a"), F.col("box").alias("a_box")).join(shifted, on="a")
    pairs = pairs.select(
        "a", "a_box", "b", "b_box", F.struct(F.col("a.cy").alias("ay"), F.col("a.cx").alias("ax"), F.col("b.cy").alias("by"), F.col("b.cx").alias("bx")).alias("top")
    )
    spark = celled.sparkSession
    linked = spark.createDataFrame([], "top struct<ay:double,ax:double,by:double,bx:double>")
    level = 0
    while True:
        near2, far2 = _box_distances("a_box", "b_box")
        classified = pairs.withColumn("_near2", near2).withColumn("_far2", far2)
        undecided = classified.filter((F.col("_near2") <= eps2) & (F.col("_far2") > eps2)).select(
            "a", "a_box", "b", "b_box", "top"
        )
        small = (F.col("a_box.n") * F.col("b_box.n") <= DIRECT_PAIRS) | F.lit(level >= MAX_REFINE_LEVELS)
        found = classified.filter(F.col("_far2") <= eps2).select("top").unionByName(
            _direct_links(undecided.filter(small), celled, side, level, eps2)
        )
        linked = linked.unionByName(found).distinct().checkpoint()
        open_pairs = undecided.filter(~small).join(linked, on="top", how="left_anti").checkpoint()
        if open_pairs.isEmpty():
            break
        level += 1
        ends = open_pairs.select(F.col("a").alias("key")).unionByName(open_pairs.select(F.col("b").alias("key"))).distinct()
        h = side / (2 ** (level - 1))
        keyed = celled.select(
            "*",
            F.struct(
                "cy",
                "cx",
                _cell("latitude", h).alias("iy"),
                _cell("longitude", h).alias("ix"),
            ).alias("key"),
        )
        inside = keyed.join(ends, on="key", how="left_semi").drop("key")
        children = _nodes(inside, side, level)
        a_kids = children.select(F.col("parent").alias("a"), F.col("key").alias("a_child"), F.col("box").alias("a_child_box"))
        b_kids = children.select(F.col("parent").alias("b"), F.col("key").alias("b_child"), F.col("box").alias("b_child_box"))
        pairs = (
            open_pairs.select("a", "b", "top")
            .join(a_kids, on="a")
            .join(b_kids, on="b")
            .select(
                F.col("a_child").alias("a"),
                F.col("a_child_box").alias("a_box"),
                F.col("b_child").alias("b"),
                F.col("b_child_box").alias("b_box"),
                "top",
            )
        )
    return linked.select(
        F.struct(F.col("top.ay").alias("cy"), F.col("top.ax").alias("cx")).alias("src"),
        F.struct(F.col("top.by").alias("cy"), F.col("top.bx").alias("cx")).alias("dst"),
    )


def _near_points(some: DataFrame, celled: DataFrame, eps: float, reach: int) -> DataFrame:
    """``latitude, longitude`` of ``some`` with each ``other`` row of ``celled`` within ``eps``, itself included."""
    steps = F.array(*[F.lit(float(step)) for step in range(-reach, reach + 1)])
    asking = some.select("latitude", "longitude", "cy", "cx").withColumn("_dy", F.explode(steps)).withColumn("_dx", F.explode(steps))
    asking = asking.select("latitude", "longitude", (F.col("cy") + F.col("_dy")).alias("cy"), (F.col("cx") + F.col("_dx")).alias("cx"))
    others = celled.select("cy", "cx", F.struct(*[c for c in celled.columns if c not in ("cy", "cx")]).alias("other"))
    apart2 = (F.col("latitude") - F.col("other.latitude")) ** 2 + (F.col("longitude") - F.col("other.longitude")) ** 2
    return asking.join(others, ["cy", "cx"]).filter(apart2 <= eps * eps).select("latitude", "longitude", "other")


def _core_points(celled: DataFrame, eps: float, reach: int, min_samples: int) -> tuple[DataFrame, DataFrame]:
    """Points with ``min_samples`` points within ``eps``, and the rest.

    All points of a cell are near each other, so a cell with ``min_samples``
    points holds core points only.  Just the points of other cells are compared
    with those around them: fewer than ``min_samples`` for each of the few cells
    near a point, however dense that point's own cell is.
    """
    crowded = celled.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_samples).drop("_n")
    sparse = celled.join(crowded, ["cy", "cx"], "left_anti")
    counted = _near_points(sparse, celled, eps, reach).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
    judged = sparse.join(counted, ["latitude", "longitude"]).select(*celled.columns, "_n").checkpoint()
    core = celled.join(crowded, ["cy", "cx"], "left_semi").select(*celled.columns)
    few = F.col("_n") < min_samples
    return core.unionByName(judged.filter(~few).drop("_n")).checkpoint(), judged.filter(few).drop("_n")


def density_clusters(points: DataFrame, eps: float = 5.0, min_samples: int = 2) -> DataFrame:
    """Density clusters of distinct ``latitude, longitude`` (plain degrees, no wrap).

    A core point has at least ``min_samples`` points within Euclidean distance
    ``eps``, itself included.  Core points near each other, directly or through
    others, form a cluster, named by its smallest core point.  Any other point
    joins the cluster of a core point near it, of several the one whose name is
    smallest, or is noise.

    A grid of side ``eps / sqrt(2)`` makes every cell a clique, so cells are the
    graph nodes.  Edges between nearby cells come from a dual-tree refinement of
    their point boxes (:func:`_cell_edges`), which never compares all point pairs
    of two dense cells.  Returns ``latitude, longitude, cluster_latitude,
    cluster_longitude, cluster_size`` (NULL name and size 1 for noise).
    """
    side = eps / math.sqrt(2.0)
    reach = math.ceil(eps / side)  # neighbouring cells that can hold a neighbour
    shared_dir(points.sparkSession)
    pts = points.select("latitude", "longitude").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).distinct()
    # Stored once: the cells feed the edge search, the cell sizes and the
    # final labels, and the refinement and component loops run several
    # jobs over them.
    celled = pts.select(
        "latitude",
        "longitude",
        _cell("latitude", side).alias("cy"),
        _cell("longitude", side).alias("cx"),
    ).checkpoint()
    # With two samples any neighbour makes a core point: components tell them
    # from noise by their size.
    core, rest = (celled, None) if min_samples <= 2 else _core_points(celled, eps, reach, min_samples)
    cell_id = F.struct("cy", "cx")
    comps = connected_components(_cell_edges(core, eps, side, reach))
    cells = core.select(cell_id.alias("node")).distinct().join(comps, on="node", how="left")
    cells = cells.select("node", F.coalesce("component", "node").alias("component"))
    members = core.select("latitude", "longitude", "cy", "cx", cell_id.alias("node")).join(cells, on="node").drop("node")
    names = members.groupBy("component").agg(F.min(F.struct("latitude", "longitude")).alias("name"))
    named = members.join(names, on="component").select("latitude", "longitude", "name", "cy", "cx")
    if rest is not None:
        named = named.checkpoint()
        joined = _near_points(rest, named, eps, reach).groupBy("latitude", "longitude").agg(F.min("other.name").alias("name"))
        named = named.drop("cy", "cx").unionByName(rest.select("latitude", "longitude").join(joined, ["latitude", "longitude"], "left"))
    sizes = named.filter("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("cluster_size"))
    labelled = named.join(sizes, on="name", how="left")
    # A core point keeps its cluster even where others took the points near it.
    is_cluster = F.col("cluster_size") >= (min_samples if rest is None else 1)
    return labelled.select(
        "latitude",
        "longitude",
        F.when(is_cluster, F.col("name.latitude")).alias("cluster_latitude"),
        F.when(is_cluster, F.col("name.longitude")).alias("cluster_longitude"),
        F.when(is_cluster, F.col("cluster_size")).otherwise(F.lit(1)).cast("bigint").alias("cluster_size"),
    )


def largest_cluster(clusters: DataFrame) -> DataFrame:
    """Member points of the largest non-noise cluster (ties: smaller name)."""
    named = clusters.filter(F.col("cluster_latitude").isNotNull())
    top = (
        named.select("cluster_latitude", "cluster_longitude", "cluster_size")
        .distinct()
        .orderBy(F.col("cluster_size").desc(), "cluster_latitude", "cluster_longitude")
        .limit(1)
    )
    return named.join(F.broadcast(top), on=["cluster_latitude", "cluster_longitude", "cluster_size"], how="left_semi").select(
        "latitude", "longitude"
    )


# --------------------------------------------------------------------------
# Nearest place
# --------------------------------------------------------------------------


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlam / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_place(points: DataFrame, places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Nearest place within ``radius_km`` of every point, else 'Location not found'.

    Points and places become unit vectors in a 3D grid whose cell side is
    the chord of ``radius_km``, so longitudes wrap at +-180 and cells need
    no widening near the poles; each point meets only the places of its 27
    neighbouring cells.  Ties by smaller ``place_id``.  Returns
    ``latitude, longitude, place_id, place_name, distance_km``.
    """
    chord = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))

    def cells(lat: Column, lon: Column) -> list[Column]:
        return [F.floor(c / chord).cast("long") for c in _unit_vector(lat, lon)]

    pts = points.select("latitude", "longitude").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).distinct()
    pc = cells(F.col("latitude"), F.col("longitude"))
    keyed_pts = pts.select("latitude", "longitude", pc[0].alias("gx"), pc[1].alias("gy"), pc[2].alias("gz"))
    qc = cells(F.col("p_lat"), F.col("p_lon"))
    offsets = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                for a in (-1, 0, 1)
                for b in (-1, 0, 1)
                for c in (-1, 0, 1)
            ]
        )
    )
    spread = places.select(
        F.col("place_id"),
        F.col("name").alias("place_name"),
        F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"),
    ).select(
        "*", qc[0].alias("qx"), qc[1].alias("qy"), qc[2].alias("qz"), offsets.alias("o")
    ).select(
        "place_id",
        "place_name",
        "p_lat",
        "p_lon",
        (F.col("qx") + F.col("o.a")).alias("gx"),
        (F.col("qy") + F.col("o.b")).alias("gy"),
        (F.col("qz") + F.col("o.c")).alias("gz"),
    )
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"))
    within = (
        keyed_pts.join(spread, on=["gx", "gy", "gz"])
        .select("latitude", "longitude", "place_id", "place_name", dist.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )
    best = within.groupBy("latitude", "longitude").agg(
        F.min_by(F.struct("place_id", "place_name", "distance_km"), F.struct("distance_km", "place_id")).alias("b")
    )
    return pts.join(best, on=["latitude", "longitude"], how="left").select(
        "latitude",
        "longitude",
        F.col("b.place_id").alias("place_id"),
        F.coalesce(F.col("b.place_name"), F.lit("Location not found")).alias("place_name"),
        F.col("b.distance_km").alias("distance_km"),
    )
