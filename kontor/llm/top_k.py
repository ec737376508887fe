"""Exact search for the k highest inner products, by selection on histograms.

Every query is scored against all vectors, in tiles of queries and candidates.
The first passes keep no scores. They count them in a histogram per query and
narrow down the interval that holds the k-th highest score. The last pass
returns the scores from that interval up, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage

BINS = 64
TILE = 2048


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Vectors as ``id`` and ``vector`` of whole numbers: floor(scale * x) of each component.

    Null vectors, and those with null or non-finite components, are left out.
    """
    finite = F.forall(
        vector_column,
        lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)),
    )
    return vectors.filter(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def _packed(vectors: DataFrame, *numbers: str) -> DataFrame:
    """Vectors of one length in tiles: ids, one binary matrix, and further numbers per vector."""
    columns = ["id", *numbers]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        def tile(size: int, rows: list[tuple]) -> pa.RecordBatch:
            matrix = np.array([row[1] for row in rows], np.int64).reshape(len(rows), size)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([size], pa.int32()),
                    pa.array([matrix.tobytes()], pa.binary()),
                    *[pa.array([[row[0][i] for row in rows]], pa.list_(pa.int64())) for i in range(len(columns))],
                ],
                names=["size", "matrix", *columns],
            )
        for batch in batches:
            numbers_of = zip(*[batch.column(name).to_pylist() for name in columns], strict=True)
            vectors_of = batch.column("vector").to_numpy(zero_copy_only=False)
            for row in zip(numbers_of, vectors_of, strict=True):
                rows = held.setdefault(len(row[1]), [])
                rows.append(row)
                if len(rows) == TILE:
                    yield tile(len(row[1]), held.pop(len(row[1])))
        for size, rows in held.items():
            yield tile(size, rows)

    kinds = ", ".join(f"`{name}` array<long>" for name in columns)
    return vectors.select(*columns, "vector").mapInArrow(pack, f"size int, matrix binary, {kinds}")


def _tiles(queries: DataFrame, candidates: DataFrame, lanes: int) -> DataFrame:
    """Every tile of queries with every tile of candidates of the same vector length.

    The candidates are dealt to lanes; the queries, a stated part of the rows, go to each lane.
    """
    dealt = candidates.select(
        F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int").alias("lane"), "size",
        F.col("matrix").alias("c_matrix"), F.col("id").alias("c_id"),
    )
    asked = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    return asked.join(dealt, ["lane", "size"])


def _scores(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of one pair of tiles (queries down), the ids of the queries and of the candidates.

    A query's score with itself is the lowest number there is.
    """
    size = batch.column("size")[row].as_py()
    read = lambda name: np.frombuffer(batch.column(name)[row].as_buffer(), np.int64).reshape(-1, size)
    ids = lambda name: batch.column(name)[row].values.to_numpy()
    queries, candidates = read("matrix"), read("c_matrix")
    q_ids, c_ids = ids("id"), ids("c_id")
    largest = size * float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    if largest < 2**53:  # exact in floating point, and much faster there
        kind = np.float32 if largest < 2**24 else np.float64
        scores = (queries.astype(kind) @ candidates.T.astype(kind)).astype(np.int64)
    else:
        scores = queries @ candidates.T
    order = np.argsort(c_ids, kind="stable")
    place = np.minimum(np.searchsorted(c_ids[order], q_ids), max(len(c_ids) - 1, 0))
    own = c_ids[order][place] == q_ids
    scores[np.flatnonzero(own), order[place[own]]] = np.iinfo(np.int64).min
    return scores, q_ids, c_ids


def _histograms(tiles: DataFrame) -> DataFrame:
    """Per query, how many scores fall into each of the bins above its ``low``, and how many lie beyond them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                scores, ids, _ = _scores(batch, row)
                low = batch.column("low")[row].values.to_numpy()[:, None]
                width = batch.column("width")[row].values.to_numpy()[:, None]
                # Bin 0 holds what lies below, the last one what lies above.
                bins = np.clip((scores - np.minimum(low, scores + 1)) // width, 0, BINS) + 1
                bins[scores < low] = 0
                places = bins + np.arange(len(ids))[:, None] * (BINS + 2)
                found = np.bincount(places.ravel(), minlength=len(ids) * (BINS + 2))
                table = found.reshape(len(ids), BINS + 2)[:, 1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.FixedSizeListArray.from_arrays(
                        pa.array(table.ravel()), BINS + 1).cast(pa.list_(pa.int64()))],
                    names=["id", "counts"],
                )

    found = tiles.mapInArrow(count, "id long, counts array<long>")
    sums = found.groupBy("id").agg(*[F.sum(F.get("counts", F.lit(i))).alias(f"n{i}") for i in range(BINS + 1)])
    return sums.select("id", F.array(*[f"n{i}" for i in range(BINS + 1)]).alias("counts"))


def _narrowed(queries: DataFrame, histograms: DataFrame, k: int) -> DataFrame:
    """Queries with the interval cut down to the bin that holds the k-th highest score.

    ``inside`` counts the scores from ``low`` up. With fewer than k scores, all of them stay.
    """
    upward = F.aggregate(
        F.reverse("counts"),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(BINS + 1).alias("bin")),
        lambda s, n: F.when(s["total"] >= k, s).otherwise(
            F.struct((s["total"] + n).alias("total"), (s["bin"] - 1).alias("bin"))
        ),
    )
    return (
        queries.join(histograms.withColumn("at", upward), "id", "left")
        .select(
            "id", "vector",
            (F.col("low") + F.coalesce("at.bin", F.lit(0)) * F.col("width")).alias("low"),
            F.greatest(F.ceil(F.col("width") / BINS), F.lit(1)).cast("long").alias("width"),
            F.coalesce("at.total", F.lit(0)).cast("long").alias("inside"),
            (F.col("width") == 1).alias("exact"),
        )
    )


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of every query with the vectors of other ids.

    Both tables have ``id`` (long, unique) and ``vector`` (array<long>).
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id, and a query with fewer than k candidates returns them all.
    Vectors of different lengths are not compared. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    lanes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.agg(F.max(F.sqrt(square))).first()[0] or 0.0
    # No score exceeds the product of the two vectors' lengths.
    reach = (F.ceil(F.sqrt(square) * (longest * (1 + 1e-9))) + 1).cast("long")
    candidates = cut_lineage(_packed(vectors))
    open_ = queries.select("id", "vector", (-reach).alias("low")).withColumn(
        "width", F.greatest(F.ceil(-2 * F.col("low") / BINS), F.lit(1)).cast("long")
    )
    done = None
    while True:
        tiles = _tiles(_packed(open_, "low", "width"), candidates, lanes)
        open_ = cut_lineage(_narrowed(open_, _histograms(tiles), k))
        # A query is settled once hardly more than k scores remain, or when only ties do.
        settled = F.col("exact") | (F.col("inside") <= 2 * k)
        part = open_.filter(settled)
        done = part if done is None else done.union(part)
        open_ = open_.filter(~settled).select("id", "vector", "low", "width")
        if open_.isEmpty():
            break
    tiles = _tiles(_packed(done.select("id", "vector", "low"), "low"), candidates, lanes)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                scores, q_ids, c_ids = _scores(batch, row)
                low = batch.column("low")[row].values.to_numpy()
                query, candidate = np.nonzero(scores >= low[:, None])
                found = scores[query, candidate]
                # Of one tile, no more than k per query can be among the results.
                order = np.lexsort((c_ids[candidate], -found, query))
                query, candidate, found = query[order], candidate[order], found[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                keep = rank < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[query[keep]]), pa.array(c_ids[candidate[keep]]), pa.array(found[keep])],
                    names=["query_id", "id", "score"],
                )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        tiles.mapInArrow(best, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
