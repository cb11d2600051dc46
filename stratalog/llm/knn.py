"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table

#: Cells; their number bounds what the driver and each task hold of the summaries.
PIVOTS = 16

#: Vectors of a cell's block, and queries of a query block, that one task multiplies.
BLOCK_ROWS = 8192


def whole_vector(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.lit(float(scale)) * x.cast("double"))
    finite = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(scaled, lambda x: F.floor(x)))


def _matrix(vectors: pa.Array | pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.array(list(vectors), dtype=kind) if len(vectors) else np.zeros((0, 0), kind)


def _lifted(x: np.ndarray, top: float) -> np.ndarray:
    """One more component that gives every vector the length ``sqrt(top)``.

    Between a query (with 0 there) and such vectors, the nearest one has the highest
    inner product: ``|q - x|^2 = |q|^2 + top - 2 q.x``.
    """
    return np.hstack([x, np.sqrt(np.maximum(0, top - (x * x).sum(1)))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are exact below 2^53 and much faster."""
    bound = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    if bound < 2.0**53:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def _best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of one block, ties to smaller ids, never the query itself."""
    found = []
    for query, row in zip(query_ids, scores, strict=True):
        keep = ids != query
        own, values = ids[keep], row[keep]
        if len(values) > k:
            least = np.partition(values, len(values) - k)[len(values) - k]
            own, values = own[values >= least], values[values >= least]
        order = np.lexsort((own, -values))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": own[order], "score": values[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k_join(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, pivots: int = PIVOTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` selects the query rows.
    Components are first made whole numbers, ``floor(scale * x)``. Every vector goes to
    the cell of its nearest pivot. From each cell's count and its distances to the pivot
    follows how near the k-th neighbour of any query of a query cell must be at least, and
    with the triangle inequality, which vectors can be that near. Only these are copied to
    the query cell (small ones share a copy). Large cells are cut into blocks, each pair of
    blocks is solved in one task, and the blocks' best are merged. Pivots are a random sample of ``pivots``
    vectors; they change the speed, not the result.

    Returns ``query_id, rank, vec_id, score``; a query has fewer than ``k`` rows only if
    there are fewer other vectors. Ties go to smaller ids. Vectors that are null, or have
    null, infinite or undefined components, or another length than most pivots, take no
    part. Rows that repeat a query's id are never its neighbours.
    """
    spark = vectors.sparkSession
    whole = work_table(vectors.select("vec_id", whole_vector(F.col("embedding"), scale).alias("x"),
                                      F.coalesce(queries, F.lit(False)).alias("is_query"))
                       .where("x is not null and vec_id is not null"), "knn-vectors")
    squares = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    sizes = whole.groupBy(F.size("x").alias("n")).agg(F.count("*").alias("rows"), F.max(squares).alias("top"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, vec_id long, score long"
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if common is None:
        return nothing
    top = float(common["top"])
    whole = whole.where(F.size("x") == common["n"])
    sample = whole.select("vec_id", "x").orderBy(F.xxhash64("vec_id")).limit(pivots).collect()
    centres = _lifted(_matrix([r["x"] for r in sample]), top)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x").to_pylist())
            if not len(x):
                continue
            flags = batch.column("is_query").to_numpy(zero_copy_only=False)
            for rows, points, query in ((np.arange(len(x)), _lifted(x, top), False),
                                        (np.flatnonzero(flags), np.hstack([x, np.zeros((len(x), 1))])[flags], True)):
                if len(rows):
                    far = _distances(points, centres)
                    cell = far.argmin(1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id").take(rows), batch.column("x").take(rows),
                         pa.array(np.full(len(rows), query)), pa.array(cell.astype(np.int32)),
                         pa.array(far[np.arange(len(rows)), cell])],
                        names=["vec_id", "x", "is_query", "cell", "radius"])

    cells = work_table(whole.mapInArrow(to_cells, "vec_id long, x array<bigint>, is_query boolean, cell int, "
                                                  "radius double"), "knn-cells")
    # At most one row a cell and kind: counts, and the least and greatest distance to the pivot.
    summary = cells.groupBy("is_query", "cell").agg(F.count("*").alias("rows"), F.min("radius").alias("least"),
                                                    F.max("radius").alias("most")).collect()
    data = {r["cell"]: r for r in summary if not r["is_query"]}
    asking = sorted((r for r in summary if r["is_query"]), key=lambda r: r["cell"])
    between = _distances(centres, centres)
    slack = 1e-6 * (1 + np.sqrt(top))  # for rounding; it only lets more vectors through
    group_of, group_rows, reach = {}, [], {}
    for r in asking:
        if not group_rows or group_rows[-1] + r["rows"] > block_rows:
            group_rows.append(0)
        group = group_of[r["cell"]] = len(group_rows) - 1
        group_rows[group] += r["rows"]
        # The k nearest lie no farther than the nearest whole cells that hold k + 1 rows (one may be the query).
        held, limit = 0, np.inf
        for bound, rows in sorted((between[r["cell"], c] + r["most"] + s["most"], s["rows"]) for c, s in data.items()):
            held += rows
            if held > k:
                limit = bound
                break
        for c, s in data.items():
            low = between[r["cell"], c] - r["most"] - limit - slack
            high = between[r["cell"], c] + r["most"] + limit + slack
            if s["most"] >= low and s["least"] <= high:
                known = reach.get((group, c), (low, high))
                reach[group, c] = min(low, known[0]), max(high, known[1])
    if not reach:
        return nothing

    # At most pivots^2 rows: which distances from a cell's pivot a group of query cells needs, and how
    # many blocks each side has.
    pairs = F.broadcast(spark.createDataFrame(
        [(g, c, float(low), float(high), -(-group_rows[g] // block_rows), -(-data[c]["rows"] // block_rows))
         for (g, c), (low, high) in reach.items()],
        "query_group int, cell int, low double, high double, query_blocks int, data_blocks int"))
    groups = F.broadcast(spark.createDataFrame(list(group_of.items()), "cell int, query_group int"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["query_group", "query_block", "cell", "data_block"]
    near = (cells.where("not is_query").join(pairs, "cell").where("radius between low and high")
            .withColumn("data_block", block("data_blocks")).withColumn("query_block", every("query_blocks"))
            .select(*keys, "vec_id", "x").toDF(*keys, "other_id", "other"))
    asked = (cells.where("is_query").select("vec_id", "x", "cell").join(groups, "cell").drop("cell")
             .join(pairs, "query_group")
             .withColumn("query_block", block("query_blocks")).withColumn("data_block", every("data_blocks"))
             .select(*keys, "vec_id", "x"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return _best(np.zeros(0), np.zeros(0), np.zeros((0, 0)), k)
        left = left.drop_duplicates("vec_id")
        return _best(left["vec_id"].to_numpy(), right["other_id"].to_numpy(),
                     _scores(_matrix(left["x"]), _matrix(right["other"])), k)

    best = asked.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInPandas(solve, schema)
    # Spark keeps k rows a query in each task before it shuffles them.
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
