"""Approximate nearest neighbours by inner product, over sharded graphs.

Distinct vectors are dealt into shards of bounded size, each with a graph of its own
that is stored as one row of a table.  Queries travel in blocks; every block meets
every shard, a beam search finds its nearest there, and the best of all shards remain.
Copies of a vector are one point, so copies of any number don't crowd a graph.  A shard
holds vectors of like length: beside a very long one, the others would all look the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.llm.graph_index import beam_search, build_graph, lengthen
from matchbook.session import stored

SHARD_ROWS = 8192
SEARCH_BEAM = 160
#: Queries that meet a shard at once, and those of them that are searched for together.
QUERY_BLOCK, SEARCHED = 8192, 512


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the vectors that can be compared.

    Left out are rows without an id and vectors that are null, zero, or hold a null or
    non-finite component.
    """
    vector = F.col(vector_col).cast("array<double>")
    return table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def usual_dimension(vectors: DataFrame) -> int:
    """The most frequent number of components, the least of equals; 0 if there are no rows."""
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usual["n"] if usual else 0


def deal_shards(points: DataFrame) -> tuple[DataFrame, int]:
    """Add ``shard`` to the points, and return the number of shards.

    Points are divided by length, in steps of a factor of 16, and then by a hash.
    """
    largest = F.array_max(F.transform("vector", F.abs))  # squares of large components could overflow
    length = largest * F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + (x / largest) ** 2))
    leveled = points.withColumn("level", F.floor(F.log2(length) / 4 + 0.5))
    first, levels = 0, []
    for r in leveled.groupBy("level").count().orderBy("level").collect():  # a few hundred at most
        parts = -(-r["count"] // SHARD_ROWS)
        levels.append((r.level, first, parts))
        first += parts
    table = points.sparkSession.createDataFrame(levels, "level long, first int, parts int")
    dealt = leveled.join(F.broadcast(table), "level").withColumn(
        "shard", (F.col("first") + F.pmod(F.xxhash64("point"), "parts")).cast("int"))
    return dealt.drop("level", "first", "parts"), first


def build_index(vectors: DataFrame, copies: int) -> tuple[DataFrame, DataFrame, int]:
    """The stored shards, the ids behind each point, and the number of shards.

    A point stands for all rows with its vector; its ``copies`` least ids are kept, as no
    result can name more of them.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    least = vectors.withColumn("place", place).where(F.col("place") <= copies)
    points = stored(least.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                    .select(F.xxhash64("vector").alias("point"), F.col("ids")[0].alias("id"), "ids", "vector"), "points")
    dealt, shards = deal_shards(points)
    kind = points.schema["id"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        # The order of insertion is random but the same whenever a task is repeated.
        points = table.column("point").combine_chunks()
        table = table.take(np.argsort(points.to_numpy(zero_copy_only=False), kind="stable"))
        table = table.take(np.random.Generator(np.random.PCG64(1)).permutation(len(table)))
        flat = table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False)
        edges = build_graph(lengthen(flat.reshape(len(table), -1)).astype(np.float32))
        return pa.table({
            "shard": table.column("shard")[:1], "points": [table.column("point").to_pylist()],
            "ids": pa.array([table.column("id").to_pylist()], pa.list_(table.schema.field("id").type)),
            "vectors": [flat.tobytes()], "edges": [edges.astype(np.int32).tobytes()]})

    index = dealt.select("id", "point", "vector", "shard").groupBy("shard").applyInArrow(
        build, f"shard int, points array<long>, ids array<{kind}>, vectors binary, edges binary")
    return stored(index, "graphs"), points.select("point", F.col("id").alias("least_id"), "ids"), shards


def nearest(queries: DataFrame, table: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", beam: int = SEARCH_BEAM) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest rows of ``table`` found for each query.

    ``queries`` and ``table`` share columns and ids; a query never finds its own id.  The
    score is the inner product in double precision; ties go to the smaller id.  Rows that
    :func:`usable_vectors` leaves out, and vectors without the table's usual dimension,
    neither search nor are found.  Several rows of one id are all found, but only the one
    with the least vector searches.  With fewer rows than ``k``, all are returned.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    same = F.size("vector") == usual_dimension(vectors)
    index, members, shards = build_index(vectors.where(same), k + 1)
    asked = usable_vectors(queries, id_col, vector_col).where(same) \
        .groupBy("id").agg(F.min("vector").alias("vector"))
    kind = asked.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_pylist()], pa.list_(part.column("id").type)),
                     pa.array([flat.tobytes()])], ["queries", "asked"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors = np.frombuffer(row["vectors"]).reshape(len(row["points"]), -1)
                points = lengthen(vectors).astype(np.float32)
                edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1)
                by_id = np.argsort(np.argsort(np.array(row["ids"]), kind="stable"))
                every = np.frombuffer(row["asked"]).reshape(len(row["queries"]), -1)
                for at in range(0, len(every), SEARCHED):
                    asked = every[at:at + SEARCHED]
                    flat = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
                    found, _ = beam_search(points, edges, flat, max(beam, 2 * k))
                    query, column = np.nonzero(found >= 0)
                    point = found[query, column]
                    score = np.einsum("ij,ij->i", asked[query], vectors[point])
                    # The best k + 1 of this shard: one may be the query's own.
                    order = np.lexsort((by_id[point], -score, query))
                    counts = np.bincount(query, minlength=len(asked))
                    order = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) <= k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["queries"][at:at + SEARCHED], batch.schema.field("queries").type.value_type)
                         .take(pa.array(query[order])),
                         pa.array(np.array(row["points"])[point[order]]), pa.array(score[order])],
                        ["query_id", "point", "score"])

    blocks = stored(asked.mapInArrow(pack, f"queries array<{kind}>, asked binary"), "queries") \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, shards) - 1))))
    found = blocks.join(index, "shard").select("queries", "asked", "points", "ids", "vectors", "edges") \
        .mapInArrow(search, f"query_id {kind}, point long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "least_id", "point")
    best = found.join(members, "point").withColumn("place", F.row_number().over(by_score)) \
        .where(F.col("place") <= k + 1)
    by_id = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return best \
        .select("query_id", F.explode("ids").alias(id_col), "score") \
        .where(F.col(id_col) != F.col("query_id")) \
        .withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k) \
        .select("query_id", "rank", id_col, "score")
