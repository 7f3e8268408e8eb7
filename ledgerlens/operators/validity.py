"""Cluster validity of many labellings at once: silhouette, Calinski-Harabasz, Davies-Bouldin.

Labellings arrive as one long table ``(RUN, <id>, CLUSTER)``; ``-1`` marks
noise, which is excluded from the cluster count but scored as one more
cluster. Calinski-Harabasz and Davies-Bouldin need only per-cluster moments
and centroid distances, so they are grouped aggregates. The silhouette needs
the sum of the distances from each point to all points of each cluster:

* space is cut into boxes, the more the more points there are. Points of one box or of
  boxes side by side are measured pair by pair;
* the distance between points of boxes further apart is smooth, so each box is
  summed up once as weights on a few fixed nodes, the weights give the sums at the nodes of
  every other box, and a polynomial through the nodes gives those at its points (Fong and
  Darve 2009). In tests the mean silhouette changes by less than 1e-6;
* few points make one box, and all their pairs are measured;
* with very many points the boxes stop getting smaller. Each is cut into cells instead, and
  the points of a cell with the same labels are measured from as one: from their mean, with their
  number and variance. Every point is still scored at its own place;
* the distances are multiplied by the one-hot label matrix of *all* runs, so a
  55-run sweep costs one distance pass;
* a task holds the distance sums by cluster of some points of one box, at most ``SUMS`` numbers.

The work grows with the 4/3rd power of the number of points up to ``MAX_BOXES`` boxes an axis,
and in line with it beyond.
``sampled_silhouette`` scores a seeded sample of points against all points
(Rousseeuw 1987 for the definition).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import half_even
from ledgerlens.session import materialize

FEATURES = ("RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING")
BLOCK = 4096
"""Most points that are scored together."""
SUMS = 1 << 22
NODES = 5
"""Nodes of a box along each axis."""

MAX_BOXES = 10
"""Most boxes along the longest axis."""
CELLS = 8
"""Cells of a box along each axis, where there would be more boxes than that."""

_STREAM_ROWS = 1024
_CACHED = 1 << 16


class _Boxes:
    """Equal cubes around all points; a cube's number leaves room for neighbours beyond the edge."""

    def __init__(self, low: Sequence[float], high: Sequence[float], per_axis: int) -> None:
        self.low, self.per_axis = np.array(low, float), per_axis
        self.width = float((np.array(high) - self.low).max()) / per_axis or 1.0
        self.steps = (per_axis + 2) ** np.arange(len(self.low))
        self.around = [int(self.steps @ step) for step in itertools.product((-1, 0, 1), repeat=len(self.low))]
        ticks = np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)
        self.ticks = ticks
        self.nodes = np.array(list(itertools.product(ticks, repeat=len(self.low))))

    def number(self, x: str):
        """The number of the cube that holds the point in the array column ``x``."""
        places = [F.floor((F.col(x)[i] - F.lit(float(low))) / F.lit(self.width)) for i, low in enumerate(self.low)]
        return sum((F.least(p, F.lit(self.per_axis - 1)) + 1) * F.lit(int(step)) for p, step in zip(places, self.steps))

    def place(self, numbers: np.ndarray) -> np.ndarray:
        return np.asarray(numbers)[..., None] // self.steps % (self.per_axis + 2) - 1

    def nodes_of(self, numbers: np.ndarray) -> np.ndarray:
        centres = self.low + (self.place(numbers) + 0.5) * self.width
        return (centres[..., None, :] + self.nodes * self.width / 2).reshape(-1, len(self.low))

    def shares(self, number: int, x: np.ndarray) -> np.ndarray:
        """For each point of a cube, the values there of the polynomials that are 1 at one node and 0 at the others."""
        x = (x - self.low - (self.place(number) + 0.5) * self.width) * 2 / self.width
        out = np.ones((len(x), 1))
        for i in range(x.shape[1]):
            gaps = x[:, i, None] - self.ticks
            own = np.column_stack([np.prod(np.delete(gaps, j, 1) / np.delete(self.ticks[j] - self.ticks, j), axis=1)
                                   for j in range(NODES)])
            out = (out[:, :, None] * own[:, None, :]).reshape(len(x), -1)
        return out


def _distance_sums(a: np.ndarray, b: np.ndarray, terms: np.ndarray, more: np.ndarray | float = 0.0) -> np.ndarray:
    """For each of ``a``, its distances to all of ``b`` times the ``terms`` of these, added up.

    ``more`` is added to the squared distances to each of ``b``. A few rows are measured at a
    time, so that their distances stay in the processor's cache.
    """
    left = np.column_stack([-2 * a, (a ** 2).sum(1), np.ones(len(a))])
    right = np.vstack([b.T, np.ones(len(b)), (b ** 2).sum(1) + more])
    out, rows = np.empty((len(a), terms.shape[1])), max(1, _CACHED // max(1, len(b)))
    for start in range(0, len(a), rows):
        found = left[start:start + rows] @ right
        np.sqrt(np.maximum(found, 0, out=found), out=found)
        out[start:start + rows] = found @ terms
    return out


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of all items of a list column."""
    return np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy())), column.flatten().to_numpy()


def _hot(rows: np.ndarray, columns: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray]:
    """The clusters that occur, and a matrix with a 1 for each row in each of them."""
    used, at = np.unique(columns, return_inverse=True)
    hot = np.zeros((height, len(used)))
    hot[rows, at] = 1
    return used, hot


def _pieces(*keys: np.ndarray, most: int | None = None) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of rows with equal keys, cut after ``most`` rows."""
    edges = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    for low, high in itertools.pairwise([0, *edges.tolist(), len(keys[0])]):
        for start in range(low, high, most or max(1, high - low)):
            yield start, min(high, start + (most or high))


def _list_array(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _far_sums(places: DataFrame, boxes: _Boxes, codes: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """``_box, _codes, _x``: for each box in ``wanted`` and each cluster, the sums at the box's nodes of the
    distances to the cluster's points in boxes that do not touch it. ``_codes`` holds the cluster's place in ``codes``."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("_box").to_numpy()
            for low, high in _pieces(numbers):
                some = batch.slice(low, high - low)
                rows, found = _lists(some.column("_codes"))
                used, hot = _hot(rows, np.searchsorted(codes, found), high - low)
                x = _lists(some.column("_x"))[1].reshape(high - low, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), numbers[low])), pa.array(used), _list_array(hot.T @ boxes.shares(numbers[low], x))],
                    ["_box", "_column", "_w"])

    size = len(boxes.nodes)
    cores = places.sparkSession.sparkContext.defaultParallelism
    tasks = min(len(wanted), max(2 * cores, -(-len(wanted) * size * len(codes) // SUMS)))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if mine is None:
                mine = wanted[batch.column("_task")[0].as_py()::tasks]
                at, nodes, sums = boxes.place(mine), boxes.nodes_of(mine), np.zeros((len(mine) * size, len(codes)))
            numbers, columns = batch.column("_box").to_numpy(), batch.column("_column").to_numpy()
            weights = _lists(batch.column("_w"))[1].reshape(-1, size)
            for low, high in _pieces(numbers):
                used, hot = _hot(np.arange(high - low), columns[low:high], high - low)
                far = np.repeat(np.abs(at - boxes.place(numbers[low])).max(1) > 1, size)
                sums[np.ix_(far, used)] += _distance_sums(nodes[far], boxes.nodes_of(numbers[low]), weights[low:high].T @ hot)
        if mine is not None:
            for i, number in enumerate(mine):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), number)), _list_array(np.arange(len(codes))[:, None]),
                     _list_array(np.ascontiguousarray(sums[i * size:(i + 1) * size].T))], ["_box", "_codes", "_x"])

    weights = materialize(places.select("_box", "_x", "_codes").repartition("_box").sortWithinPartitions("_box").mapInArrow(
        weigh, "_box long, _column long, _w array<double>"))
    return weights.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_task"), "*").repartitionById(
        tasks, "_task").sortWithinPartitions("_box").mapInArrow(add_up, "_box long, _codes array<long>, _x array<double>")


def _by_cell(places: DataFrame, boxes: _Boxes, cells: int) -> DataFrame:
    """``_box, _x, _codes, _w, _v``: one row for the points of a cell that have the same labels in all runs.

    The mean distance of a place to points around ``_x`` is the root of the squared distance to
    ``_x`` plus the part of their variance that lies across the line between them: of three
    axes two, which ``_v`` holds.
    """
    dims = len(boxes.low)
    side = boxes.width / cells
    x = [F.col("_x")[i] for i in range(dims)]
    cell = [F.floor((c - F.lit(float(low))) / F.lit(side)).alias(f"_k{i}") for i, (c, low) in enumerate(zip(x, boxes.low))]
    spread = sum(F.var_pop(c) for c in x) * F.lit((dims - 1) / dims)
    return places.groupBy("_box", *cell, "_codes").agg(
        F.array(*[F.avg(c) for c in x]).alias("_x"), F.count("*").cast("double").alias("_w"), spread.alias("_v")).select(
        "_box", "_x", "_codes", "_w", "_v")


def _silhouettes(points: DataFrame, labels: DataFrame, id_col: str, features: Sequence[str],
                 scored: DataFrame | None, block: int, per_axis: int | None = None,
                 cells: int | None = None) -> DataFrame:
    """``RUN, _sum, _n``: silhouettes of the points in ``scored`` (all if None), added up in parts.

    ``per_axis`` is the number of boxes along the longest axis, and ``cells`` that of the cells of
    a box (0: none); by default as many as suit the number of points.
    """
    # Run and cluster number in one value that sorts by both.
    code = F.shiftleft(F.col("RUN").cast("long"), 32) + F.col("CLUSTER") + F.lit(1 << 31)
    places = materialize(
        points.select(id_col, F.array(*[F.col(f).cast("double") for f in features]).alias("_x"))
        .join(labels.groupBy(id_col).agg(F.array_sort(F.collect_list(code)).alias("_codes")), id_col))
    # One row for each cluster of each run.
    clusters = places.select(F.explode("_codes").alias("code")).groupBy("code").count().orderBy("code").collect()
    codes, sizes = (np.array([row[i] for row in clusters], np.int64) for i in (0, 1))
    chosen = places if scored is None else places.join(scored.select(id_col), id_col, "left_semi")
    n, dims = chosen.count(), len(features)
    total, *ends = places.agg(F.count("*"), *[end(F.col("_x")[i]) for end in (F.min, F.max) for i in range(dims)]).first()
    if per_axis is None:
        per_axis = int((0.2 * (n * total) ** (1 / 3)) ** (1 / dims))
        if cells is None and per_axis >= MAX_BOXES:
            per_axis, cells = MAX_BOXES, CELLS
    # Below five boxes an axis, most boxes touch.
    if per_axis < 5 or not np.isfinite(np.array(ends, float)).all():
        per_axis = 1
    boxes = _Boxes(ends[:dims] if n else [0] * dims, ends[dims:] if n else [0] * dims, per_axis)
    number = boxes.number("_x") if per_axis > 1 else F.lit(boxes.steps.sum())
    places, chosen = (side.withColumn("_box", number.cast("long")) for side in (places, chosen))
    cores = places.sparkSession.sparkContext.defaultParallelism
    block = max(1, min(block, SUMS // max(1, len(codes)), -(-n // (2 * cores))))
    # One row for each box that holds a point to score; its points are dealt into parts.
    held = np.array([tuple(row) for row in chosen.groupBy("_box").count().orderBy("_box").collect()], np.int64).reshape(-1, 2)
    parts = -(-held[:, 1] // block)
    groups = F.broadcast(places.sparkSession.createDataFrame(
        list(zip(held[:, 0].tolist(), (parts.cumsum() - parts).tolist(), parts.tolist())), "_box long, _first long, _parts long"))
    runs, first = np.unique(codes >> 32, return_index=True)
    edges = [*first.tolist(), len(codes)]

    def silhouettes(sums: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Sum of the silhouettes and number of points for each run."""
        out = []
        for low, high in itertools.pairwise(edges):
            mine = (column >= low) & (column < high)
            total, at, size = sums[row[mine], low:high], column[mine] - low, sizes[low:high]
            each = np.arange(len(at))
            inner = total[each, at] / np.maximum(size[at] - 1, 1)
            means = total / size
            means[each, at] = np.inf
            outer = means.min(1, initial=np.inf)
            larger = np.maximum(inner, outer)
            fair = (size[at] > 1) & np.isfinite(outer) & (larger > 0)
            out.append((((outer[fair] - inner[fair]) / larger[fair]).sum(), len(at)))
        return np.array(out)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, group, own = np.zeros((len(runs), 2)), None, []
        for batch in batches:
            numbers, kinds = batch.column("_group").to_numpy(), batch.column("_kind").to_numpy()
            for low, high in _pieces(numbers, kinds, most=_STREAM_ROWS):
                some = batch.slice(low, high - low)
                x = _lists(some.column("_x"))[1].reshape(high - low, -1)
                row, column = _lists(some.column("_codes"))
                if numbers[low] != group:
                    if own:
                        found += silhouettes(sums, rows, columns)
                    group, own, sums = numbers[low], [], None
                if kinds[low] == 0:
                    own.append((x, row + sum(len(o[0]) for o in own), np.searchsorted(codes, column)))
                    continue
                if not own:  # a part that no point fell to
                    continue
                if sums is None:
                    block_x, rows, columns = (np.concatenate(part) for part in zip(*own))
                    sums = np.zeros((len(block_x), len(codes)))
                    shares = boxes.shares(some.column("_box")[0].as_py(), block_x) if kinds[low] == 1 else None
                if kinds[low] == 1:
                    sums[:, column] += shares @ x.T
                else:
                    used, hot = _hot(row, np.searchsorted(codes, column), high - low)
                    hot *= some.column("_w").to_numpy()[:, None]
                    sums[:, used] += _distance_sums(block_x, x, hot, some.column("_v").to_numpy())
        if own:
            found += silhouettes(sums, rows, columns)
        yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int32)), pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int64))],
                                         ["RUN", "_sum", "_n"])

    def dealt(side: DataFrame, kind: int) -> DataFrame:
        """A side's rows for the parts of its box: those to score (0) for one, the others for each."""
        part = (F.pmod(F.xxhash64(id_col), "_parts") if kind == 0
                else F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        return side.join(groups, "_box").withColumn("_part", part).select(
            (F.col("_first") + F.col("_part")).alias("_group"), F.lit(kind).alias("_kind"), "_box", "_x", "_codes",
            *(["_w", "_v"] if kind == 2 else [F.lit(1.0).alias("_w"), F.lit(0.0).alias("_v")]))

    near = (materialize(_by_cell(places, boxes, cells)) if per_axis > 1 and cells
            else places.withColumns({"_w": F.lit(1.0), "_v": F.lit(0.0)}))
    if per_axis > 1:
        near = near.withColumn("_box", F.explode(F.array(*[F.col("_box") + F.lit(step) for step in boxes.around])))
    rows = dealt(chosen, 0).unionByName(dealt(near, 2))
    if per_axis > 1:
        rows = rows.unionByName(dealt(_far_sums(places, boxes, codes, held[:, 0]), 1))
    tasks = max(1, min(int(parts.sum()), 8 * cores) if per_axis > 1 else int(parts.sum()))
    return rows.repartitionById(tasks, F.pmod("_group", F.lit(tasks)).cast("int")).sortWithinPartitions(
        "_group", "_kind").mapInArrow(score, "RUN int, _sum double, _n long")


def _cluster_moments(points: DataFrame, labels: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    lab = labels.join(points.select(id_col, *features), id_col, "inner")
    aggs = [F.count(F.lit(1)).alias("_nc")]
    for f in features:
        aggs += [F.avg(f).alias(f"_m_{f}"), F.var_pop(f).alias(f"_v_{f}")]
    return lab.groupBy("RUN", "CLUSTER").agg(*aggs)


def calinski_harabasz_runs(points: DataFrame, labels: DataFrame, id_col: str,
                           features: Sequence[str] = FEATURES) -> DataFrame:
    """Per run: ``(B / (k - 1)) / (W / (n - k))``, 1.0 when W is 0; raw (unrounded) ``_CH``."""
    mom = _cluster_moments(points, labels, id_col, features)
    w = sum((F.col("_nc") * F.col(f"_v_{f}")) for f in features)
    tot = mom.groupBy("RUN").agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"),
                                 *[(F.sum(F.col("_nc") * F.col(f"_m_{f}")) / F.sum("_nc")).alias(f"_g_{f}")
                                   for f in features])
    j = mom.join(tot, "RUN", "inner")
    between = sum(F.col("_nc") * (F.col(f"_m_{f}") - F.col(f"_g_{f}")) ** 2 for f in features)
    agg = j.groupBy("RUN").agg(F.first("_n").alias("_n"), F.first("_k").alias("_k"), F.sum(between).alias("_B"),
                               F.sum(w).alias("_W"))
    ch = F.when(F.col("_W") == 0, F.lit(1.0)).otherwise(
        (F.col("_B") / (F.col("_k") - 1)) / (F.col("_W") / (F.col("_n") - F.col("_k"))))
    return agg.select("RUN", F.when((F.col("_k") >= 2) & (F.col("_k") <= F.col("_n") - 1), ch).alias("_CH"))


def davies_bouldin_runs(points: DataFrame, labels: DataFrame, id_col: str,
                        features: Sequence[str] = FEATURES) -> DataFrame:
    """Per run: mean over clusters of the worst ``(s_c + s_d) / d(m_c, m_d)``; raw ``_DB``."""
    mom = _cluster_moments(points, labels, id_col, features).select(
        "RUN", "CLUSTER", *[F.col(f"_m_{f}") for f in features])
    lab = labels.join(points.select(id_col, *features), id_col, "inner")
    dist = F.sqrt(sum((F.col(f) - F.col(f"_m_{f}")) ** 2 for f in features))
    spread = lab.join(mom, ["RUN", "CLUSTER"], "inner").groupBy("RUN", "CLUSTER").agg(
        F.avg(dist).alias("_s"))
    cents = mom.join(spread, ["RUN", "CLUSTER"], "inner")
    other = cents.select("RUN", F.col("CLUSTER").alias("_c2"), F.col("_s").alias("_s2"),
                         *[F.col(f"_m_{f}").alias(f"_o_{f}") for f in features])
    pairs = cents.join(other, "RUN", "inner").where(F.col("CLUSTER") != F.col("_c2"))
    cd = F.sqrt(sum((F.col(f"_m_{f}") - F.col(f"_o_{f}")) ** 2 for f in features))
    ratio = F.when(cd > 0, (F.col("_s") + F.col("_s2")) / cd).otherwise(F.lit(0.0))
    worst = pairs.groupBy("RUN", "CLUSTER").agg(F.max(ratio).alias("_r"))
    k = cents.groupBy("RUN").agg(F.count(F.lit(1)).alias("_k"))
    return worst.groupBy("RUN").agg(F.avg("_r").alias("_DB")).join(k, "RUN", "right").select(
        "RUN", F.when(F.col("_k") >= 2, F.col("_DB")).alias("_DB"))


def cluster_validity_runs(points: DataFrame, labels: DataFrame, id_col: str = "CUSTOMER_ID",
                          features: Sequence[str] = FEATURES, block: int = BLOCK,
                          per_axis: int | None = None) -> DataFrame:
    """Validity of every run in ``labels``: one row per ``RUN``.

    Columns: ``RUN, N_POINTS, N_CLUSTERS, NOISE_POINTS, SILHOUETTE, CALINSKI_HARABASZ,
    DAVIES_BOULDIN``. ``N_CLUSTERS`` leaves noise out; the metrics treat noise
    as one more cluster and are null when ``N_CLUSTERS < 2`` or when the
    number of label classes is not between 2 and ``N_POINTS - 1``.
    """
    labels = labels.select(F.col("RUN").cast("int"), F.col(id_col).cast("bigint"),
                           F.col("CLUSTER").cast("int")).persist()
    counts = labels.groupBy("RUN").agg(
        F.count(F.lit(1)).alias("N_POINTS"),
        F.count_distinct(F.when(F.col("CLUSTER") != -1, F.col("CLUSTER"))).alias("N_CLUSTERS"),
        F.count_distinct("CLUSTER").alias("_classes"),
        F.count_if(F.col("CLUSTER") == -1).alias("NOISE_POINTS"))
    sil = _silhouettes(points, labels, id_col, features, None, block, per_axis).groupBy("RUN").agg(
        (F.sum("_sum") / F.sum("_n")).alias("_SIL"))
    out = (counts.join(sil, "RUN", "left").join(calinski_harabasz_runs(points, labels, id_col, features), "RUN", "left")
           .join(davies_bouldin_runs(points, labels, id_col, features), "RUN", "left"))
    ok = (F.col("N_CLUSTERS") >= 2) & (F.col("_classes") >= 2) & (F.col("_classes") <= F.col("N_POINTS") - 1)
    return out.select(
        "RUN", F.col("N_POINTS").cast("bigint"), F.col("N_CLUSTERS").cast("int"),
        F.col("NOISE_POINTS").cast("bigint"),
        F.when(ok, half_even("_SIL", 4)).alias("SILHOUETTE"),
        F.when(ok, half_even("_CH", 1)).alias("CALINSKI_HARABASZ"),
        F.when(ok, half_even("_DB", 4)).alias("DAVIES_BOULDIN"))


def single_run(labels: DataFrame, id_col: str = "CUSTOMER_ID") -> DataFrame:
    """A ``(id, CLUSTER)`` labelling as run 0 of a long label table."""
    return labels.select(F.lit(0).alias("RUN"), id_col, "CLUSTER")


def sampled_silhouette(points: DataFrame, labels: DataFrame, id_col: str = "CUSTOMER_ID",
                       features: Sequence[str] = FEATURES, sample_size: int = 10_000, seed: int = 42,
                       block: int = BLOCK) -> DataFrame:
    """Silhouette estimated from a seeded sample of points scored against all points.

    The sample is the ``sample_size`` points with the smallest seeded hash of
    their id (a top-k, so exactly ``min(sample_size, n)`` points). With
    ``sample_size >= n`` it equals the exact silhouette. One row:
    ``SAMPLE_SIZE, N_CLUSTERS, SILHOUETTE``.
    """
    lab = single_run(labels, id_col).persist()
    sample = lab.select(id_col).orderBy(F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col)).limit(sample_size)
    s = _silhouettes(points, lab, id_col, features, sample, block)
    stats = lab.agg(F.count_distinct(F.when(F.col("CLUSTER") != -1, F.col("CLUSTER"))).alias("N_CLUSTERS"),
                    F.count_distinct("CLUSTER").alias("_classes"), F.count(F.lit(1)).alias("_n"))
    agg = s.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("SAMPLE_SIZE"), (F.sum("_sum") / F.sum("_n")).alias("_sil"))
    out = agg.withColumn("_one", F.lit(1)).join(stats.withColumn("_one", F.lit(1)), "_one")
    ok = (F.col("_classes") >= 2) & (F.col("_classes") <= F.col("_n") - 1)
    return out.select(F.col("SAMPLE_SIZE").cast("bigint"), F.col("N_CLUSTERS").cast("int"),
                      F.when(ok, half_even("_sil", 4)).alias("SILHOUETTE"))
