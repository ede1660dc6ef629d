"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Vectors are dealt to shards by a hash. Each shard is a hierarchy of graphs in flat
arrays: a layer holds the first vectors of the layer below, and links each one to
close vectors in different directions. A search scans the small top layer and walks
down, keeping the best vectors seen. The results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import gather_ranges, ship_package
from marquee.session import job_dir
from marquee.sources.files import read_table

#: Vectors of a shard at most, on average, and the bytes they may take.
SHARD_ROWS, SHARD_BYTES = 8192, 16 << 20
#: Links of a vector; the bottom layer has twice as many.
LINKS = 16
#: Vectors kept while searching, when linking new vectors and when answering queries.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
#: The top layer has at most so many vectors; each layer has this part of the one below.
TOP_ROWS, LAYER_SHARE = 64, 16
BATCH = 512
#: Queries searched at once, and such blocks for each copy of a shard.
QUERY_ROWS, BLOCKS_A_COPY = 512, 64

GRAPH = "shard int, size int, ids binary, vectors binary, links array<binary>"


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in single precision."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, ids: np.ndarray,
         width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` points that a walk from ``ids`` on meets, best first; -1 where there are fewer.

    All queries walk at once. Each turn opens the best ``step`` points not yet opened.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    seen[rows, ids] = True
    near = np.where(ids < 0, -np.inf, np.matmul(points[ids], queries[:, :, None])[:, :, 0])
    order = np.argsort(-near, axis=1)[:, :width]
    ids, near = ids[rows, order], near[rows, order]
    closed = ids < 0
    active = np.arange(len(queries))
    out_ids, out_near = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf, np.float32)
    while len(active):
        rows = np.arange(len(active))[:, None]
        pick = np.argsort(closed, axis=1, kind="stable")[:, :step]
        opened = np.where(closed[rows, pick], -1, ids[rows, pick])
        closed[rows, pick] = True
        new = []
        for k in range(opened.shape[1]):
            found = np.where(opened[:, k:k + 1] < 0, -1, links[opened[:, k]])
            found = np.where(seen[active[:, None], found], -1, found)
            seen[active[:, None], found] = True
            new.append(found)
        new = np.concatenate(new, axis=1)
        value = np.where(new < 0, -np.inf, np.matmul(points[new], queries[active][:, :, None])[:, :, 0])
        ids, near = np.concatenate([ids, new], axis=1), np.concatenate([near, value], axis=1)
        closed = np.concatenate([closed, new < 0], axis=1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        ids, near, closed = ids[rows, order], near[rows, order], closed[rows, order]
        done = closed.all(axis=1)
        if done.any():
            out_ids[active[done], :ids.shape[1]], out_near[active[done], :ids.shape[1]] = ids[done], near[done]
            active, ids, near, closed = active[~done], ids[~done], near[~done], closed[~done]
    return out_ids, out_near


def spread(points: np.ndarray, ids: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
    """Choose ``n`` links of each row: close points that are not closer to a chosen one, then the closest."""
    order = np.argsort(-near, axis=1, kind="stable")
    rows = np.arange(len(ids))[:, None]
    ids, near = ids[rows, order], near[rows, order]
    ids[:, 1:][(ids[:, 1:] == ids[:, :-1])] = -1
    between = np.matmul(points[ids], points[ids].transpose(0, 2, 1))
    hidden, chosen = ids < 0, np.zeros(ids.shape, bool)
    count = np.zeros(len(ids), np.int64)
    for j in range(ids.shape[1]):
        take = ~hidden[:, j] & (count < n)
        chosen[:, j], count = take, count + take
        hidden |= take[:, None] & (between[:, j] > near)
    order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :n]
    return ids[rows, order]


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the targets of the ``new`` points back to them, dropping links where there are too many."""
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    one, first, n = np.unique(target, return_index=True, return_counts=True)
    place = gather_ranges(np.zeros(len(one), np.int64), n)
    added = np.full((len(one), links.shape[1]), -1)
    fits = place < links.shape[1]
    added[np.repeat(np.arange(len(one)), n)[fits], place[fits]] = source[fits]
    for i in range(0, len(one), BATCH):
        at, more = one[i:i + BATCH], added[i:i + BATCH]
        both = np.concatenate([links[at], more], axis=1)
        both = both[:, (both >= 0).any(axis=0)]
        value = np.where(both < 0, -np.inf, np.matmul(points[both], points[at][:, :, None])[:, :, 0])
        kept = spread(points, both, value, links.shape[1])
        links[at] = -1
        links[at, :kept.shape[1]] = kept


def build_layers(points: np.ndarray, n_links: int = LINKS, width: int = BUILD_WIDTH) -> list[np.ndarray]:
    """Neighbour arrays of all layers, from the bottom up; -1 fills unused places."""
    sizes = [len(points)]
    while sizes[-1] > TOP_ROWS:
        sizes.append(-(-sizes[-1] // LAYER_SHARE))
    layers: list[np.ndarray] = []
    for level in reversed(range(len(sizes))):
        size = sizes[level]
        links = np.full((size, n_links * (2 if level == 0 else 1)), -1)
        done = 0
        while done < size:
            # The first batch holds all points of the layer above, where walks come from.
            last = min(size, max(done + BATCH, sizes[level + 1] if level + 1 < len(sizes) else 0))
            new = np.arange(done, last)
            inside = points[new] @ points[new].T
            np.fill_diagonal(inside, -np.inf)
            best = np.argsort(-inside, axis=1)[:, :min(width, len(new) - 1)]
            ids, near = new[best], np.take_along_axis(inside, best, axis=1)
            if done:
                found, value = walk(points, links, points[new], descend(points, layers, points[new]), width)
                ids, near = np.concatenate([ids, found], axis=1), np.concatenate([near, value], axis=1)
                order = np.argsort(-near, axis=1)[:, :width]
                ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
            if ids.shape[1]:
                chosen = spread(points, ids, near, n_links)
                links[new, :chosen.shape[1]] = chosen
                _link_back(points, links, new)
            done = last
        layers.insert(0, links)
    return layers


def descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Walk down ``layers`` from the whole top layer; returns where to enter the layer below them."""
    ids = np.broadcast_to(np.arange(len(layers[-1])), (len(queries), len(layers[-1])))
    for links in reversed(layers):
        ids = walk(points, links, queries, ids, width)[0]
    return ids


def search_layers(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The points found nearest to each query, best first; -1 where there are fewer."""
    top = len(layers[-1])
    ids = (np.broadcast_to(np.arange(top), (len(queries), top)) if len(layers) == 1
           else descend(points, layers[1:], queries))
    return walk(points, layers[0], queries, ids, width)[0]


def _usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no missing or non-finite component, and one that is not 0."""
    value = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                copies: int = 6, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every vector; returns the saved shards, one row each.

    Equal vectors share a place in the graph, with their ``copies`` smallest
    ids: an answer of k rows never needs more than k + 1 of them. Vectors that
    are NULL, zero or have NULL or non-finite components, and rows without an
    id, are left out. Repeated rows count once. Vectors of different sizes are
    kept in different shards and never compared.
    """
    spark, path = vectors.sparkSession, job_dir(vectors.sparkSession, "vector_index")
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & _usable("vector")))
    # The ranks are limited before the shuffle too, so that a frequent vector fills no task.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    (rows.withColumn("rank", rank).where(F.col("rank") <= copies)
         .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
         .write.parquet(f"{path}/vectors"))
    distinct = spark.read.parquet(f"{path}/vectors").withColumn("size", F.size("vector"))
    sizes = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
    shards, first = F.lit(None).cast("int"), 0
    for size, n in sorted(sizes.items()):
        parts = -(-n // max(1, min(shard_rows, SHARD_BYTES // (8 * size))))
        shards = F.when(F.col("size") == size, first + F.pmod(F.xxhash64("vector"), F.lit(parts))).otherwise(shards)
        first += parts
    ship_package()

    def build(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        order = np.argsort(table.column("turn").to_numpy())
        matrix = _matrix(table.column("vector"), size)[order]
        ids = np.full((len(matrix), copies), -1, np.int64)
        for i, known in enumerate(table.column("ids").take(pa.array(order)).to_pylist()):
            ids[i, :len(known)], ids[i, len(known):] = known, known[-1]
        links = [x.astype(np.int32).tobytes() for x in build_layers(directions(matrix))]
        return pa.table({"shard": table.column("shard")[:1], "size": table.column("size")[:1], "ids": [ids.tobytes()],
                         "vectors": [matrix.tobytes()], "links": pa.array([links], pa.list_(pa.binary()))})

    (distinct.withColumn("shard", shards.cast("int")).withColumn("turn", F.xxhash64(F.lit(1), "vector"))
             .repartition(max(1, first), "shard").groupBy("shard").applyInArrow(build, GRAPH)
             .write.parquet(f"{path}/shards"))
    return spark.read.schema(GRAPH).parquet(f"{path}/shards")


def search_index(index: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                 vector_col: str = "embedding", width: int = SEARCH_WIDTH, copies: int = 6) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Blocks of queries are compared with every shard. The score is the cosine in
    double precision; ties go to the smaller id, and a vector with the query's
    own id is no answer. ``copies`` is that of the index and at least k + 1.
    Queries without a direction or an id get no rows; repeated queries count once.
    """
    if copies <= k:
        raise ValueError("the index must hold k + 1 ids of equal vectors")
    spark, path = index.sparkSession, job_dir(index.sparkSession, "vector_search")
    (queries.select(F.col(id_col).cast("bigint").alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("query_id").isNotNull() & _usable("vector"))
            .dropDuplicates().withColumn("size", F.size("vector")).write.parquet(f"{path}/queries"))
    saved = spark.read.parquet(f"{path}/queries")
    n_blocks = max(1, -(-saved.count() // QUERY_ROWS))
    n_copies, n_shards = -(-n_blocks // BLOCKS_A_COPY), index.count()
    blocks = (saved.groupBy("size", F.pmod(F.xxhash64("query_id", "vector"), F.lit(n_blocks)).cast("int").alias("block"))
                   .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
                   .withColumn("copy", (F.col("block") / BLOCKS_A_COPY).cast("int")))
    shards = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1))))
    pairs = (blocks.join(index.select("size", "shard"), "size")
                   .repartition(max(1, n_shards * n_copies), "shard", "copy")
                   .join(shards.drop("size").repartition(max(1, n_shards * n_copies), "shard", "copy"), ["shard", "copy"])
                   .select("size", "queries", "ids", "vectors", "links"))
    ship_package()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                size = row["size"].as_py()
                matrix = np.frombuffer(row["vectors"].as_buffer(), np.float64).reshape(-1, size)
                known = np.frombuffer(row["ids"].as_buffer(), np.int64).reshape(-1, copies)
                layers = [np.frombuffer(x.as_buffer(), np.int32) for x in row["links"]]
                layers = [x.reshape(-1, LINKS * (1 if j else 2)) for j, x in enumerate(layers)]
                asked = row["queries"].values
                names = asked.field("query_id").to_numpy()
                vectors = _matrix(asked.field("vector"), size)
                points = directions(matrix)
                for j in range(0, len(names), QUERY_ROWS):
                    yield _answers(matrix, known, search_layers(points, layers, directions(vectors[j:j + QUERY_ROWS]), width),
                                   names[j:j + QUERY_ROWS], vectors[j:j + QUERY_ROWS], k)

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def _answers(matrix: np.ndarray, known: np.ndarray, found: np.ndarray, names: np.ndarray,
             vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` rows of one shard for each query, with exact scores."""
    query, place = np.nonzero(found >= 0)
    at = found[query, place]
    lengths = np.sqrt((matrix * matrix).sum(axis=1))[at] * np.sqrt((vectors * vectors).sum(axis=1))[query]
    score = (matrix[at] * vectors[query]).sum(axis=1) / lengths
    ids = known[at]
    fresh = np.ones(ids.shape, bool)
    fresh[:, 1:] = ids[:, 1:] != ids[:, :-1]
    fresh &= ids != names[query][:, None]
    query, score, ids = np.repeat(query, fresh.sum(axis=1)), np.repeat(score, fresh.sum(axis=1)), ids[fresh]
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(names[query][best]), pa.array(ids[best]), pa.array(score[best])],
                                      ["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector of ``embeddings``, searched among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5)
