"""Link documents whose sets of word n-grams are nearly equal, by a prefix-tree join.

Every document is the set of its n-gram hashes.
The work is dealt out so that two similar sets always meet: the hash range is
cut into more segments than two such sets can differ in, so that they agree on
a whole segment. Sets that agree on one, directly or through others, form a
group. In each group the sets are ordered from the rarest to the most common item
and stored in a prefix tree. A set walks the
tree, sharing the overlap counted on common prefixes, and leaves a branch when
the items left on either side can't reach the overlap it needs, or when the
branch is linked with it already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.scratch import Scratch
from marquee.llm.texts import (SMALL_BLOCK, TextBlock, blocks, gather_ranges, give_back_memory, map_blocks, mix, ship_package,
                               small_enough)
from marquee.session import job_dir
from marquee.sources.files import read_table

#: Largest set size of each level; sets that are at least two thirds alike are at most one level apart.
LEVELS = np.unique(np.ceil(6 * 1.5 ** np.arange(60)).astype(np.int64))
#: Items of a part of a group; a task compares two parts at a time.
PART = 1 << 19
#: Pairs that each part of a group is in at a time, as the first of the two.
SHIFTS = 4


def shingle_sets(block: TextBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ordered distinct hashes of each text's ``k``-word runs, and their bounds.

    A text with fewer words, but not none, has its whole sequence as the only run.
    """
    words = block.words(lower=True)
    first, length = words.run_starts(k), np.diff(words.bounds)
    starts, hashes = [first], [words.run_hashes(first, k)]
    for n in range(1, k):
        short = words.bounds[:-1][length == n]
        starts.append(short)
        hashes.append(words.run_hashes(short, n))
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    order = np.argsort(starts, kind="stable")
    hashes, bounds = hashes[order], np.searchsorted(starts[order], words.bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set: equal sets have equal ids."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def segment_keys(hashes: np.ndarray, bounds: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the hash segments of each set; any two similar sets share one. Also the set of each.

    Two sets of ``m`` and ``n`` items that overlap in ``percent`` hundredths of
    their union differ in at most ``(m + n) * (100 - percent) / (100 + percent)``.

    Segments with fewer than two items say little and are left out, unless a
    set has so few others that a similar set might differ in all of them.
    """
    size, sets, keys = np.diff(bounds), [], []
    level, reach = np.searchsorted(LEVELS, size), size * 100 // percent
    above = np.searchsorted(LEVELS, reach)
    for at, use in ((level, size > 0), (above, (size > 0) & (above > level))):
        own, most = np.flatnonzero(use), LEVELS[at]
        if not len(own):
            continue
        parts = ((2 * most * (100 - percent) // (100 + percent) + 1) * 23 // 20).astype(np.uint64)
        item = gather_ranges(bounds[:-1][own], size[own])
        owner = np.repeat(own, size[own])
        segment = ((hashes[item] >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
        cut = np.flatnonzero(np.concatenate(
            [[True], (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])]))
        count = np.diff(np.append(cut, len(item)))
        content = np.add.reduceat(mix(hashes[item]), cut)
        owner, segment = owner[cut], segment[cut]
        strong = np.bincount(owner[count > 1], minlength=len(size))
        differ = (size + np.minimum(most, reach)) * (100 - percent) // (100 + percent)
        weak = strong <= differ
        emit = (count > 1) | weak[owner]
        place = at.astype(np.uint64) << np.uint64(40)
        keys.append(mix(content[emit] + mix(place[owner[emit]] + segment[emit])))
        sets.append(owner[emit])
        thin = own[weak[own]]
        every = np.repeat(thin, parts[thin].astype(np.int64))
        number = gather_ranges(np.zeros(len(thin), np.int64), parts[thin].astype(np.int64))
        taken = owner.astype(np.int64) << 32 | segment.astype(np.int64)
        empty = ~np.isin(every << 32 | number, taken)
        keys.append(mix(mix(place[every[empty]] + number[empty].astype(np.uint64))))
        sets.append(every[empty])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(sets)


def _keyed_sets(k: int, percent: int):
    """Rows of segment key and set id; sets that agree within a block are linked there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch.column(0), SMALL_BLOCK):
                hashes, bounds = shingle_sets(block, k)
                keys, owner = segment_keys(hashes, bounds, percent)
                ids = set_ids(hashes, bounds)[owner]
                order = np.lexsort([ids, keys])
                keys, ids = keys[order], ids[order]
                first = np.ones(len(keys), bool)
                first[1:] = keys[1:] != keys[:-1]
                leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
                pairs = np.unique(np.stack([ids, leader])[:, leader != ids], axis=1)
                link = mix(mix(pairs[0].view(np.uint64)) + pairs[1].view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys[first], link, link]).view(np.int64)),
                     pa.array(np.concatenate([ids[first], pairs[0], pairs[1]]))],
                    ["key", "set_id"])
        give_back_memory()
    return run


def candidate_groups(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Group the sets that share a segment key, directly or through others: ``node, root``."""
    keyed = texts.mapInArrow(_keyed_sets(k, percent), "key bigint, set_id bigint")
    earlier = F.lag("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    pairs = keyed.select(F.col("set_id").alias("a"), earlier.alias("b")).where("b != a")
    return connected_components(pairs)


def _distinct_sets(k: int):
    """The id, size and items of each set, once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, block in blocks(batch.column(0), SMALL_BLOCK):
                hashes, bounds = shingle_sets(block, k)
                ids = set_ids(hashes, bounds)
                new = [i for i, x in enumerate(ids.tolist()) if not (x in seen or seen.add(x))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[new]), pa.array(np.diff(bounds)[new]),
                     pa.array([hashes[bounds[i]:bounds[i + 1]].tobytes() for i in new], pa.binary())],
                    ["set_id", "size", "items"])
        seen.clear()
        give_back_memory()
    return run


def _rarest_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Number the items of a group from the rarest to the most common, and order each set so."""
    items, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(items), np.int64)
    number[np.lexsort([items, count])] = np.arange(len(items))
    return [np.sort(part) for part in np.split(number[place], np.cumsum([len(s) for s in sets])[:-1])]


class PrefixTree:
    """Ordered sets stored by common prefixes; finds links until all similar sets are connected.

    With ``stored``, only so many of the first sets are in the tree, and only
    the others are compared with them.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, stored: int | None = None):
        self.sets, self.percent = _rarest_first(sets), percent
        self.parent = list(range(len(sets)))
        self.asking = range(stored or 0, len(sets))
        order = sorted(range(stored or len(sets)), key=lambda i: self.sets[i].astype(">u8").tobytes())
        self.root = self._node(order, 0)

    def _node(self, order: list[int], depth: int) -> dict:
        """The tree of the sets in ``order``, which agree on their first ``depth`` items."""
        root: dict = {}
        todo, wide = [(order, depth, root)], []
        while todo:
            members, start, node = todo.pop()
            one, other = self.sets[members[0]], self.sets[members[-1]]
            size = min(len(one), len(other))
            differ = np.flatnonzero(one[start:size] != other[start:size])
            end = start + int(differ[0]) if len(differ) else size
            sizes = [len(self.sets[i]) for i in members]
            node.update(items=one[start:end], end=end, least=min(sizes), most=max(sizes),
                        first=members[0], ends=[i for i in members if len(self.sets[i]) == end],
                        branches=[], joined=False)
            rest = [i for i in members if len(self.sets[i]) > end]
            at = 0
            while at < len(rest):
                stop = at + 1
                while stop < len(rest) and self.sets[rest[stop]][end] == self.sets[rest[at]][end]:
                    stop += 1
                branch: dict = {}
                node["branches"].append(branch)
                todo.append((rest[at:stop], end, branch))
                at = stop
            if len(node["branches"]) > 8:
                wide.append(node)
        for node in wide:
            self._index(node)
        return root

    def _index(self, node: dict) -> None:
        """File a node's branches under the items of which a similar set must hold at least one.

        A set misses at most ``100 - percent`` hundredths of a similar one's
        items, so it holds one of the first few. Branches with fewer items
        before they divide are always tried.
        """
        node["by_item"], node["short"] = {}, []
        for branch in node["branches"]:
            few = branch["most"] * (100 - self.percent) // 100 + 1
            if len(branch["items"]) < few:
                node["short"].append(branch)
            else:
                for item in branch["items"][:few].tolist():
                    node["by_item"].setdefault(item, []).append(branch)

    def _branches(self, node: dict, items: list[int]) -> list[dict]:
        """The branches of a node that may hold a set similar to one of these items."""
        if "by_item" not in node:
            return node["branches"]
        by_item = node["by_item"]
        found = {id(b): b for item in items if item in by_item for b in by_item[item]}
        return [*node["short"], *found.values()]

    def find(self, i: int) -> int:
        """The set that stands for everything linked with set ``i``."""
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that connect all sets reachable by such pairs."""
        for x in self.asking:
            items = self.sets[x]
            trail, numbers = [], items.tolist()
            todo = [(self.root, 0)]
            while todo:
                node, shared = todo.pop()
                if node["joined"] and self.find(node["first"]) == self.find(x):
                    continue
                trail.append(node)
                own = node["items"]
                if len(own):
                    at = np.searchsorted(items, own)
                    shared += int(np.count_nonzero(items[np.minimum(at, len(items) - 1)] == own))
                    passed = int(np.searchsorted(items, own[-1], "right"))
                else:
                    passed = 0
                needed = -(-self.percent * (len(items) + node["least"]) // (100 + self.percent))
                if shared + min(len(items) - passed, node["most"] - node["end"]) < needed:
                    continue
                for y in node["ends"]:
                    if ((100 + self.percent) * shared >= self.percent * (len(items) + len(self.sets[y]))
                            and self.find(x) != self.find(y)):
                        self.parent[self.find(y)] = self.find(x)
                        yield x, y
                todo.extend((branch, shared) for branch in self._branches(node, numbers))
            for node in reversed(trail):
                if not node["joined"]:
                    root = self.find(node["first"])
                    node["joined"] = (all(self.find(y) == root for y in node["ends"])
                                      and all(b["joined"] and self.find(b["first"]) == root
                                              for b in node["branches"]))


def _links_of_parts(percent: int):
    """Links within a part, or from the sets of one part that ask to those of another."""
    def links(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("asks").to_numpy(), kind="stable")
        asks, ids = table.column("asks").to_numpy()[order], table.column("set_id").to_numpy()[order]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("items").take(pa.array(order))]
        stored = int(np.count_nonzero(asks == 0))
        tree = PrefixTree(sets, percent, stored if stored < len(sets) else None)
        found = np.array(list(tree.links()), np.int64).reshape(-1, 2)
        if len(sets) > 1000:
            del tree, sets
            give_back_memory()
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})
    return links


def part_pairs(members: DataFrame, shifts: range) -> DataFrame:
    """Deal out each part of a group with the parts that are ``shifts`` places after it.

    So a set is copied at most twice for each shift, however many parts its group has.
    """
    shift = F.explode(F.filter(F.array(*(F.lit(s) for s in shifts)), lambda s: s <= F.floor(F.col("parts") / 2))).alias("shift")
    dealt = members.select("root", "set_id", "items", "parts", "part", shift)
    asks = F.explode(F.when(F.col("shift") > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("asks")
    return dealt.select("*", asks).select("root", "set_id", "items", "asks", "shift",
                                          F.pmod(F.col("part") - F.col("shift") * F.col("asks"), F.col("parts")).alias("stored"))


def similar_sets(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Label each set that has similar ones with the set that stands for all it is linked with.

    A group is cut into parts of about ``PART`` items. A task looks for links
    within one part or between two, so it holds two parts at most. The pairs of
    parts are dealt out in turns, so that the copies on disk stay in proportion to the sets.
    """
    tables = Scratch(texts.sparkSession, "grouped_sets")
    groups = candidate_groups(texts, k, percent).withColumnRenamed("node", "set_id")
    found = texts.mapInArrow(_distinct_sets(k), "set_id bigint, size bigint, items binary")
    members = tables.save(found.join(small_enough(groups, 16), "set_id").dropDuplicates(["set_id"]), "sets")
    wide = members.groupBy("root").agg(F.ceil(F.sum("size") / PART).cast("int").alias("parts")).where("parts > 1")
    most = wide.agg(F.max("parts")).first()[0] or 1
    members = (members.join(F.broadcast(wide), "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                      .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")))
    found, keys = [], ["root", "stored", "shift"]
    for low in range(0, most // 2 + 1, SHIFTS):
        pairs = part_pairs(members, range(low, low + SHIFTS))
        # Dealt by pair of parts, since those of one group may be too many for one task.
        links = pairs.repartition(*keys).groupBy(*keys).applyInArrow(_links_of_parts(percent), "a bigint, b bigint")
        found.append(tables.save(links, f"links_{low}"))
        tables.drop()
    roots = connected_components(reduce(DataFrame.unionByName, found))
    tables.drop(*tables.saved)
    return roots


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word runs overlap in at
    least ``percent`` hundredths of their union. ``component_id`` is the smallest id
    reachable by links, the document's own included. Words are separated by
    ASCII spaces, with A-Z in lower case.

    NULL and empty texts have no set and link with nothing, not even each
    other. Repeated rows are copies of each other. A row without an id gets
    the smallest id among its copies, or NULL. Other columns play no part.
    """
    ship_package()
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    roots = similar_sets(source.select("text"), words, percent)

    def measure(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        hashes, bounds = shingle_sets(block, words)
        return [pa.array(np.diff(bounds)), pa.array(set_ids(hashes, bounds))]

    path = job_dir(spark, "shingle_sets")
    map_blocks(source, "text", "n_shingles bigint, set_id bigint", measure, SMALL_BLOCK).drop("text").write.parquet(path)
    sets = spark.read.parquet(path)
    first = (sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"))
                 .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                 .withColumn("root", F.coalesce("root", "set_id")))
    labels = (first.join(first.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
                   .select("set_id", "component_id"))
    return (sets.join(labels, "set_id", "left")
                .select(F.col("id").alias(id_col), "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.col("component_id"))
                         .otherwise(F.col("id")).alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of every document, for runs of four words and a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
