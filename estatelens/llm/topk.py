"""Exact top-k search by tiled matrix products.

Queries are packed into blocks and all vectors into shards.  Every shard meets
every query block in one matrix product, of which only each query's best few
columns are kept; these short lists are then merged per query.  Blocks and
shards have fixed sizes, so no task grows with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048  # queries in a block
SHARD = 4096  # vectors in a shard
EXACT = 2.0 ** 53
SMALL = 32 << 20  # bytes of query blocks that every executor may hold


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers."""
    number = F.col(vector)
    return vectors.where(number.isNotNull() & (F.size(number) > 0)
                         & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector of long) as tiles (width, ids, data) of up to ``size`` vectors of one width."""
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def tile(width: int, own: list) -> pa.RecordBatch:
            return pa.record_batch({
                "width": pa.array([width], pa.int32()),
                "ids": pa.array([np.array([i for i, _ in own], np.int64).tobytes()]),
                "data": pa.array([np.stack([v for _, v in own]).astype(np.int64).tobytes()])})

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = v.values.to_numpy(zero_copy_only=False)
                own = waiting.setdefault(len(v), [])
                own.append((i, v))
                if len(own) == size:
                    yield tile(len(v), waiting.pop(len(v)))
        for width, own in waiting.items():
            yield tile(width, own)

    return rows.mapInArrow(tiles, "width int, ids binary, data binary")


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles give them exactly while they stay below 2^53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def search(queries: DataFrame, vectors: DataFrame, k: int, store, small: int = SMALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have columns (id, vector), vectors of long.  A query never finds its
    own id; ties go to the smaller id; vectors of another width have no
    product.  Returns (query_id, rank, vec_id, score), without rows for a query
    that has no candidates; repeated rows are found as often as they occur.
    ``store`` writes a table to shared storage and returns the copy.  Query
    blocks of up to SMALL bytes go to every executor.  Larger ones are dealt,
    with the shards, into lanes, as nearly all vectors have the same width.
    """
    blocks = store(packed(queries.select("id", "vector"), BLOCK)).withColumnsRenamed({"ids": "query_ids", "data": "query_data"})
    shards = packed(vectors.select("id", "vector"), SHARD)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, ids, data, query_ids, query_data in batch[
                    ["width", "ids", "data", "query_ids", "query_data"]].itertuples(index=False, name=None):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                order = np.argsort(ids, kind="stable")
                ids, table = ids[order], np.frombuffer(data, np.int64).reshape(-1, width)[order]
                scores = products(np.frombuffer(query_data, np.int64).reshape(-1, width), table)
                own = query_ids[:, None] == ids
                kept = min(k, len(ids))
                lowest = np.iinfo(np.int64).min
                scores[own] = lowest
                least = np.partition(scores, len(ids) - kept, axis=1)[:, len(ids) - kept]
                row, column = np.nonzero((scores >= least[:, None]) & ~own)
                # highest score first, then the smaller id; only the first k of each query stay
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, column = row[place < k], column[place < k]
                yield pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": scores[row, column]})

    if (blocks.agg(F.sum(F.length("query_data"))).first()[0] or 0) <= small:
        pairs = shards.join(F.broadcast(blocks), "width")
    else:
        lanes = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = (shards.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
                 .join(blocks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))), ["width", "lane"]))
    lists = pairs.mapInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
