"""Nearest vectors by inner product: an index of lists, and within the probed ones an adaptive scan of dimensions.

List centres come from a bounded sample; every vector is in the list whose centre has the closest direction, and long lists are split into cells of
bounded size. A query looks at the lists whose centres fit it best. There vectors are turned by a random rotation, which spreads their length evenly,
and read in blocks of columns: after each block a test gives up vectors whose product so far would be unlikely for one of
the nearest. Survivors get their exact product on the original vectors, in double precision.

Vectors that are null, all zero, of another length than most, or that hold null or non-finite numbers take no part. Ties go to the smaller id. Rows with one id count as
separate candidates, but never for a query of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 4096
BLOCK = 16


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id and vector (doubles) of the rows that can take part."""
    values = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), values.alias("vector")).where(F.col("id").isNotNull())
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(fine)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


class Index:
    """List centres and the rotation, fitted on sample vectors."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        distinct = np.unique(units, axis=0)  # a very common vector must not take many centres
        self.centres = distinct[rng.choice(len(distinct), min(lists, len(distinct)), replace=False)]
        for _ in range(8):
            near = self.nearest(units)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, near, units)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(length > 0, sums / np.where(length > 0, length, 1), self.centres)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([(vectors[i : i + 4096] @ self.centres.T).argmax(axis=1) for i in range(0, len(vectors), 4096)])

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        count = min(count, len(self.centres))
        return np.argpartition(-(queries @ self.centres.T), count - 1, axis=1)[:, :count]


def scan_cell(vectors: np.ndarray, turned: np.ndarray, ids: np.ndarray, query: np.ndarray, turned_query: np.ndarray, query_id: int, k: int, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of a cell's k nearest vectors to one query, nearest first."""
    alive = np.flatnonzero(ids != query_id)
    size = turned.shape[1]
    part = turned[alive, :BLOCK] @ turned_query[:BLOCK]
    if len(alive) > k:
        first = alive[np.argpartition(-part, k - 1)[:k]]
        bar = (vectors[first] * query).sum(axis=1).min()
        lengths = (turned[alive] ** 2).sum(axis=1) * (turned_query**2).sum()
        for at in range(BLOCK, size, BLOCK):
            # of a product that reaches the bar, a random share of the columns holds about that share of it
            share = at / size
            spread = np.sqrt((lengths + bar**2) * share * (1 - share) / size)
            stays = part >= share * bar - doubt * spread
            alive, part, lengths = alive[stays], part[stays], lengths[stays]
            part = part + turned[alive, at : at + BLOCK] @ turned_query[at : at + BLOCK]
    scores = (vectors[alive] * query).sum(axis=1)
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def nearest_vectors(
    vectors: DataFrame, queries: Column, *, key: str = "vec_id", vector: str = "embedding", k: int = 20, lists: int = 64, probed: int = 52, sample: int = 20_000, doubt: float = 4.0
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors found for each row that meets the condition `queries`.

    The index is fitted on at most `sample` vectors, drawn by a hash of their ids; all rows are indexed and searched."""
    output = "query_id bigint, vec_id bigint, score double"
    rows = usable(vectors, key, vector)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"]
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = Index(_matrix(drawn.combine_chunks()), lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.nearest(_matrix(batch.column(1))) if batch.num_rows else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))], names=["id", "vector", "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.probes(_matrix(batch.column(1)), probed).astype(np.int32) if batch.num_rows else np.empty((0, 1), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], names=["id", "vector", "lists"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(left) and len(right):
            ids, values = left["id"].to_numpy(), _matrix(left["vector"].combine_chunks())
            turned = values @ index.rotation
            asked = _matrix(right["vector"].combine_chunks())
            for query_id, query, turned_query in zip(right["id"].to_pylist(), asked, asked @ index.rotation, strict=True):
                out.append((query_id, *scan_cell(values, turned, ids, query, turned_query, query_id, k, doubt)))
        flat = lambda place, kind: np.concatenate([x[place] for x in out]).astype(kind) if out else np.empty(0, dtype=kind)
        return pa.table({"query_id": np.repeat(np.array([x[0] for x in out], dtype=np.int64), [len(x[1]) for x in out]), "vec_id": flat(1, np.int64), "score": flat(2, np.float64)})

    listed = rows.mapInArrow(assign, "id bigint, vector array<double>, list int")
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}  # at most `lists` rows
    cells = F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in (pair[0], -(-pair[1] // CELL)))), F.col("list"))
    stored = listed.withColumn("cell", F.pmod(F.xxhash64("id"), cells).cast("int"))
    # queries are dealt out as well, so that no task has to answer very many at one cell
    groups = max(1, sum(sizes.values()) // 1_000_000)
    stored = stored.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))) if groups > 1 else stored.withColumn("group", F.lit(0))
    asked = vectors.where(queries)
    asked = usable(asked, key, vector).mapInArrow(probe, "id bigint, vector array<double>, lists array<int>")
    asked = asked.select("id", "vector", F.explode("lists").alias("list")).where(F.col("list").isin(*sizes))
    asked = asked.withColumn("cell", F.explode(F.sequence(F.lit(0), (cells - 1).cast("int")))).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    by = ("list", "cell", "group")
    found = stored.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(search, output)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and with one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
