"""Exact search for the highest inner products between integer vectors.

Queries meet all candidates in blocks of bounded size. The first passes only count scores:
histograms summed over all blocks narrow down, for each query, the range that holds its k-th
highest score. The last pass returns the few rows that reach it. Blocks are scored anew in
each pass, as storing all scores would take far more room than computing them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.llm.texts import written

Key = tuple[pa.Scalar, ...]
BINS = 1024
QUERIES, CANDIDATES = 4096, 8192  # rows in a block
ROWS = 256  # queries scored at a time


def integers(vector: str, scale: int = 64) -> Column:
    """A vector's components times ``scale``, rounded down; null for a vector that is null,
    empty, or holds a component that is null or not finite."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows.column("vector").combine_chunks()
    return np.asarray(vectors.flatten()).reshape(rows.num_rows, -1)


def _scores(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Scores of some queries against all rows of the block, and which pairs count."""
    q, c = _matrix(queries), _matrix(rows)
    most = float(np.abs(q.astype(float)).max()) * float(np.abs(c.astype(float)).max()) * q.shape[1]
    if most < 2**53:  # floating point is exact here, and much faster
        q, c = q.astype(float), c.astype(float)
    own, ids = np.asarray(queries.column("query_id")), np.asarray(rows.column("id"))
    for start in range(0, len(q), ROWS):
        part = slice(start, start + ROWS)
        yield part, q[part] @ c.T, own[part, None] != ids


def _count(k: int):
    """How many of a block's scores are in each bin of a query's range, from the highest
    down to the bin of the block's own k-th: lower ones can't matter. Scores above the range
    are in bin BINS."""

    def run(key: Key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[np.array([], np.int64)] for _ in range(3)]
        if queries.num_rows and rows.num_rows:
            names = np.asarray(queries.column("query"))
            low, width = (np.asarray(queries.column(c))[:, None] for c in ("low", "width"))
            for part, scores, other in _scores(queries, rows):
                bins = np.clip((scores - low[part]) // width[part], -1, BINS).astype(np.int64)
                bins[~other] = -1
                least = np.partition(bins, -k, axis=1)[:, -k, None] if bins.shape[1] > k else 0
                at, _ = hits = np.nonzero((bins >= least) & (bins >= 0))
                both, counts = np.unique(at * (BINS + 1) + bins[hits], return_counts=True)
                for side, new in zip(found, (names[part][both // (BINS + 1)], both % (BINS + 1), counts)):
                    side.append(new)
        return pa.table(dict(zip(("query", "bin", "n"), map(np.concatenate, found))))

    return run


def _best(k: int):
    """A block's k best rows for each query among those that reach its limit."""

    def run(key: Key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[np.array([], np.int64)] for _ in range(4)]
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            names, own = np.asarray(queries.column("query")), np.asarray(queries.column("query_id"))
            ids, low = np.asarray(rows.column("id")), np.asarray(queries.column("low"))
            for part, scores, other in _scores(queries, rows):
                at, column = np.nonzero((scores >= low[part, None]) & other)
                value = scores[at, column].astype(np.int64)
                order = np.lexsort((column, -value, at))
                at, column, value = at[order], column[order], value[order]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                at, column, value = (x[place < k] for x in (at, column, value))
                for side, new in zip(found, (names[part][at], own[part][at], ids[column], value)):
                    side.append(new)
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), map(np.concatenate, found))))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vector`` is an array of whole numbers (see ``integers``). Queries are the rows where
    ``is_query`` holds; all rows are candidates but those with the query's own id. Returned
    are ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by id, and
    a query with fewer than ``k`` candidates gets all. Rows with a null id or vector take no
    part, and only vectors of one length are compared. A query row that is repeated whole
    counts once; different vectors under one id are queries of their own.
    """
    usable = vectors.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull())
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    queries = (
        usable.filter(is_query)
        .select(F.col(vec_id).cast("long").alias("query_id"), F.col(vector).alias("vector"))
        .distinct()
        .withColumns({"length": F.size("vector"), "query": F.xxhash64("query_id", "vector")})
    )
    total, longest = rows.agg(F.count("*"), F.max(norm)).first()
    reach = F.ceil(norm * (longest or 0.0) * (1 + 1e-9)) + 1.0
    state = queries.withColumns(
        {"low": -reach, "width": F.ceil(reach * 2 / BINS).cast("double"), "done": F.lit(False)}
    )
    state = written(state, "queries")
    query_blocks = state.count() // QUERIES + 1
    least = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // query_blocks
    blocks = max(1, least, (total or 0) // CANDIDATES + 1)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.withColumn("b", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("a", numbers(query_blocks)).groupBy("length", "a", "b")

    def blockwise(some: DataFrame, run: Callable, schema: str) -> DataFrame:
        own = some.withColumn("a", F.pmod("query", F.lit(query_blocks)).cast("int")).withColumn("b", numbers(blocks))
        return own.groupBy("length", "a", "b").cogroup(dealt).applyInArrow(run, schema)

    while not (open_ := state.filter("NOT done")).isEmpty():
        bins = blockwise(open_, _count(k), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        higher = Window.partitionBy("query").orderBy(F.desc("bin"))
        bins = bins.withColumn("reached", F.sum("n").over(higher))
        enough = F.col("reached") >= k
        chosen = bins.groupBy("query").agg(
            F.max(F.when(enough, F.struct("bin", "reached", "n"))).alias("at"), F.max("reached").alias("all")
        )
        width = F.greatest(F.ceil(F.col("width") / BINS), F.lit(1)).cast("double")
        few = F.col("at").isNull() | (F.col("at.reached") <= 4 * k) | (F.col("width") <= 1)
        narrowed = open_.join(chosen, "query", "left").select(
            *queries.columns,
            F.when(F.col("at").isNull(), F.col("low")).otherwise(F.col("low") + F.col("at.bin") * F.col("width")).alias("low"),
            width.alias("width"),
            few.alias("done"),
        )
        state = written(state.filter("done").select(narrowed.columns).union(narrowed), "queries")
    best = blockwise(state, _best(k), "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
