"""Merge conversations that begin alike into a trie, and sum up what lies below each node.

A node is a distinct sequence of first turns. Sums over subtrees are found by
centroid decomposition: a component of the forest is split at a node whose removal
leaves parts of at most half its weight; what lies below that node is summed up once
and added to the nodes on the path from it to the top of the component. Components
too large for a task are split by Spark joins, the others within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import ship_package, small_enough
from marquee.operators.ordered import ordered_parts, positions, preceding
from marquee.session import job_dir

#: Weight of the largest component that one task splits on its own.
TASK_WEIGHT = 1 << 13

WORD = r"[^\x20\x09-\x0D]+"


def _tops(parent: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """The highest node of the component that each node is in."""
    here = np.arange(len(parent))
    top = np.where((parent < 0) | removed | removed[parent], here, parent)
    while True:
        higher = top[top]
        if (higher == top).all():
            return top
        top = higher


def forest_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the subtree of every node of a forest; ``parent`` is -1 at the top of a tree.

    ``weight`` grows from a node to its parent by at least 1 more than the
    weights of all children together, so it can balance the parts.
    """
    weight, total = weight.copy(), values.copy()
    removed, here = np.zeros(len(parent), bool), np.arange(len(parent))
    top = _tops(parent, removed)
    while not removed.all():
        heavy = ~removed & (2 * weight >= weight[top])
        above = np.zeros(len(parent), bool)
        above[parent[heavy & (top != here)]] = True
        centre = np.flatnonzero(heavy & ~above)
        now = np.zeros(len(parent) + 1, bool)
        now[centre], path_end = True, removed.copy()
        removed[centre] = True
        top = _tops(parent, removed)
        below = np.flatnonzero(~removed & now[parent[top]])
        gain = np.zeros_like(values)
        np.add.at(gain, parent[top[below]], values[below])
        total[centre] += gain[centre]
        gain, lost, up = gain[centre] + values[centre], weight[centre], parent[centre]
        while len(up):
            inside = (up >= 0) & ~path_end[up]
            gain, lost, up = gain[inside], lost[inside], up[inside]
            total[up] += gain
            weight[up] -= lost
            up = parent[up]
    return total


def _task_totals(nodes: DataFrame, values: list[str], sums: list[str], per_task: int) -> DataFrame:
    """Add the sums within small components; whole components go to a task."""
    flat = nodes.select("node", "parent", F.pmod(F.xxhash64("top"), F.lit(max(1, -(-nodes.count() // per_task)))).alias("task"),
                        "node.a", "node.b", F.col("parent.a").alias("up_a"), F.col("parent.b").alias("up_b"),
                        "weight", *values, *sums).drop("node", "parent")
    schema = ", ".join(["a long", "b long", *(f"{s} long" for s in sums)])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        parent = pd.MultiIndex.from_frame(part[["a", "b"]]).get_indexer(pd.MultiIndex.from_frame(part[["up_a", "up_b"]]))
        own = part[values].to_numpy(np.int64)
        more = forest_totals(parent, part["weight"].to_numpy(np.int64), own) - own
        return pd.concat([part[["a", "b"]], part[sums] + more], axis=1)

    ship_package()
    return (flat.groupBy("task").applyInPandas(add, schema)
                .select(F.struct("a", "b").alias("node"), *sums))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], task_weight: int = TASK_WEIGHT) -> DataFrame:
    """Sum ``values`` over the subtree of each node of one tree: ``node`` and ``sum_...`` for each value.

    ``nodes`` has ``node``, ``parent`` (structs of two longs ``a`` and ``b``,
    0 and 0 at the root), ``depth``, ``weight`` (how often conversations pass
    through the node or end below it, summed over its subtree) and ``conv_id``,
    the smallest conversation through the node. ``paths`` has ``conv_id``,
    ``depth``, ``node`` and ``parent`` of each conversation at each depth from 1.
    """
    spark, path = nodes.sparkSession, job_dir(nodes.sparkSession, "subtree_totals")
    sums, turn = [f"sum_{v}" for v in values], 0

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{turn}/{name}")
        return spark.read.parquet(f"{path}/{turn}/{name}")

    # A component is named after its top node; a node without a component is done.
    zero = F.lit(0).cast("bigint")
    state = saved(nodes.select("node", "depth", "conv_id", "weight", "parent", *values, *(F.col(v).alias(s) for v, s in zip(values, sums)),
                               F.struct(zero.alias("a"), zero.alias("b")).alias("top")), "state")
    while True:
        turn += 1
        large = saved(state.where("top IS NOT NULL").groupBy("top").agg(F.max("weight").alias("whole"))
                           .where(F.col("whole") > task_weight), "large")
        if large.isEmpty():
            break
        # The deepest node that holds at least half of the weight.
        found = F.struct("node", "conv_id", "depth", "weight", *values)
        centres = saved(state.join(small_enough(large, 32), "top").where("2 * weight >= whole")
                             .groupBy("top").agg(F.max_by(found, "depth").alias("centre")), "centres")
        few = small_enough(centres, 100)
        under = (paths.join(few, F.col("parent") == F.col("centre.node"))
                      .select("conv_id", "top", F.col("node").alias("child"), F.col("centre.depth").alias("cut")))
        split = saved(state.join(under, ["conv_id", "top"], "left")
                           .withColumn("child", F.when(F.col("depth") > F.col("cut"), F.col("child"))).drop("cut"), "split")
        below = split.where("child IS NOT NULL").groupBy("top").agg(*(F.sum(v).alias(v) for v in values))
        gains = saved(centres.join(below.select("top", F.struct(*values).alias("below")), "top", "left")
                             .select("top", "centre", *(F.coalesce(f"below.{v}", zero).alias(v) for v in values)), "gains")
        some = small_enough(gains, 150)
        path_up = (paths.join(some.select("top", "centre", *values), (paths.conv_id == F.col("centre.conv_id"))
                              & (paths.depth <= F.col("centre.depth")))
                        .select(F.col("parent").alias("node"), "top", F.col("centre.weight").alias("lost"),
                                *((F.col(v) + F.col(f"centre.{v}")).alias(f"gain_{v}") for v in values)))
        itself = gains.select("centre.node", "top", F.lit(None).cast("bigint").alias("lost"),
                              *(F.col(v).alias(f"gain_{v}") for v in values))
        changes = path_up.unionByName(itself).withColumn("changed", F.lit(True))
        removed = F.col("changed") & F.col("lost").isNull()
        state = saved(
            split.join(changes, ["node", "top"], "left")
                 .withColumns({s: F.col(s) + F.coalesce(f"gain_{v}", zero) for v, s in zip(values, sums)}
                              | {"weight": F.col("weight") - F.coalesce("lost", zero),
                                 "top": F.when(F.coalesce(removed, F.lit(False)), None).otherwise(F.coalesce("child", "top"))})
                 .select(state.columns), "state")
    rest = _task_totals(state.where("top IS NOT NULL"), values, sums, task_weight)
    return state.where("top IS NULL").select("node", *sums).unionByName(rest)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ordered, comma-joined ``conv_id`` of each ``node``.

    Ranges of the ids are joined in parallel; a digest takes them one after
    another, so a node where very many conversations end is never held whole.
    """
    parts = ordered_parts(ends, ["node"], ["conv_id"])
    pieces = (parts.groupBy("node", "_part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
                   .select("node.a", "node.b", "_part", "ids"))
    ship_package()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(DIGEST.names, x)) for x in done], DIGEST)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip(DIGEST.names, (*last, state.hexdigest())))], DIGEST)

    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "_part")
                  .mapInArrow(digest, "a long, b long, ends_sha256 string")
                  .select(F.struct("a", "b").alias("node"), "ends_sha256"))


DIGEST = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                task_weight: int = TASK_WEIGHT) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (words that need not be processed
    again if each node is processed once, in the subtree) and ``ends_sha256``
    (of the ids of the conversations that end there). A conversation is looked
    up by ``conv_id`` and cut after ``depth`` turns to get the texts of a node.

    Turns are ordered by ``turn``, NULL first, then role and text; repeated
    rows are turns of their own. A NULL role or text counts as empty.
    ``conversations`` may name further conversations, which have no turns. Rows
    without a conversation id are left out. Without conversations there are no
    rows. Further columns are ignored.
    """
    spark, path = turns.sparkSession, job_dir(turns.sparkSession, "prefix_trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    # Equal hashes are equal turns, so their order does not matter.
    keys, order = ["conv_id"], ["turn", "a", "b"]
    parts = positions(ordered_parts(rows, keys, order), keys, order, "depth").withColumn("depth", F.col("depth") + 1)
    # The key of a prefix combines the hashes of its turns, each with its place.
    parts = parts.withColumns({"own_a": F.xxhash64("depth", "a"), "own_b": F.xxhash64("depth", "b")})
    before = preceding(parts, keys, order, {"up_a": F.col("own_a"), "up_b": F.col("own_b")}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    zero = F.lit(0).cast("bigint")
    up = [F.coalesce("up_a", zero), F.coalesce("up_b", zero)]
    (before.select("conv_id", "depth", "words", F.struct(up[0].alias("a"), up[1].alias("b")).alias("parent"),
                   F.struct(up[0].bitwiseXOR(F.col("own_a")).alias("a"), up[1].bitwiseXOR(F.col("own_b")).alias("b")).alias("node"))
           .write.parquet(f"{path}/paths"))
    paths = spark.read.parquet(f"{path}/paths")

    root = F.struct(zero.alias("a"), zero.alias("b"))
    ids = paths.select("conv_id", "depth", "node")
    if conversations is not None:
        more = conversations.select(F.col(conv_col).cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL")
        ids = ids.unionByName(more.select("conv_id", zero.alias("depth"), root.alias("node")))
    (ids.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
        .write.parquet(f"{path}/ends"))
    ends = spark.read.parquet(f"{path}/ends")

    steps = (paths.join(ends.select("conv_id", "length"), "conv_id")
                  .unionByName(ends.select("conv_id", "length", zero.alias("depth"), zero.alias("words"),
                                           F.lit(None).cast(paths.schema["node"].dataType).alias("parent"), root.alias("node"))))
    children = F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
    (steps.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
                               F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), children)
          .write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(below, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
                  .withColumns({"leaves": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("words")}))
    totals = subtree_totals(nodes.withColumn("parent", F.coalesce("parent", F.struct(F.lit(-1).cast("bigint").alias("a"), zero.alias("b")))),
                            paths, ["leaves", "saved"], task_weight)
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(_id_digests(ends.select("node", "conv_id")), "node", "left").join(names, "parent", "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("sum_leaves").alias("n_leaves"),
                         F.col("sum_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
