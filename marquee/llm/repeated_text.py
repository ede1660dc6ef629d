"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: the byte run with the
smallest hash inside it, the first if several are equal. Equal strings have
equal anchors in the same place. Neighbouring strings mostly share their
anchor; together they form a stretch. Only stretches whose anchor occurs
elsewhere can repeat, and only those that differ around it need a closer look:
they are dealt out by anchor into shards. Each shard builds a suffix array,
ordered as deep as the strings are long, which tells those that repeat in the
shard. An anchor with very many stretches is dealt to several shards, which are
then merged by looking up the strings of each in the others by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.scratch import Scratch
from marquee.llm.suffixes import SuffixArray
from marquee.llm.texts import (SMALL_BLOCK, TextBlock, blocks, byte_codes, give_back_memory, join_frequent, map_blocks,
                               member, range_hashes, ship_package, text_key, true_runs)
from marquee.sources.files import read_table

LENGTH = 400
RUN = 16
#: Stretches of one anchor in a shard, and bytes of stretches that a suffix array takes at a time.
SHARD_STRETCHES = 1024
SHARD_BYTES = 1 << 19
#: Bytes of a text whose anchors are sought at a time.
STEP = 1 << 19
#: Keys that hold more than one row in this many are joined apart; there can be no more than this many.
FREQUENT = 1000


def anchors(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a block: first string start, number of starts, and hash of the anchor."""
    data, width = block.data, length - RUN + 1
    end = np.repeat(block.offsets[1:], np.diff(block.offsets))
    parts = []
    for low in range(0, max(len(data) - length + 1, 0), STEP):
        piece = data[low:low + STEP + length - 1]
        at = np.arange(len(piece) - RUN + 1)
        hashes = range_hashes(byte_codes(lower=False)[piece], at, at + RUN)
        rows = -(-len(at) // width) + 1
        value = np.full(rows * width, 0xFFFFFFFFFFFFFFFF, np.uint64)
        value[:len(at)] = (hashes & np.uint64(0xFFFFFFFFFF000000)) | at.astype(np.uint64)
        value = value.reshape(rows, width)
        ahead = np.minimum.accumulate(value, axis=1).ravel()
        behind = np.minimum.accumulate(value[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(piece) - length + 1
        chosen = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
                  & np.uint64(0xFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.arange(low, low + n) + length <= end[low:low + n])
        chosen = chosen[start]
        cut = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])) if len(start) else start
        parts.append((start[cut] + low, np.diff(np.append(cut, len(start))), hashes[chosen[cut]]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _stretches(length: int):
    """A row for each stretch of each different text of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            for first, last, block in blocks(batch.column(2), SMALL_BLOCK):
                own = keys[:, first:last]
                new = np.array([not (k in seen or seen.add(k)) for k in zip(*own.tolist())])
                start, count, anchor = anchors(block, length)
                text = np.searchsorted(block.offsets, start, "right") - 1
                use = new[text] if len(text) else np.zeros(0, bool)
                start, count, anchor, text = start[use], count[use], anchor[use], text[use]
                data = block.data.tobytes()
                content = b"".join(blake2b(data[a:b], digest_size=8).digest()
                                   for a, b in zip(start.tolist(), (start + count + length - 1).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(np.frombuffer(content, np.int64)),
                     pa.array(own[0][text]), pa.array(own[1][text]),
                     pa.array((start - block.offsets[text]).astype(np.int32)),
                     pa.array(count.astype(np.int32))],
                    ["anchor", "content", "a", "b", "low", "n"])
        give_back_memory()
    return run


def _cut_out(length: int):
    """The bytes of the wanted stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_py().encode()
                yield pa.RecordBatch.from_pylist(
                    [{**w, "bytes": data[w["low"]:w["low"] + w["n"] + length - 1]} for w in wanted],
                    pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("low", pa.int32()),
                               ("n", pa.int32()), ("shards", pa.int32()), ("bytes", pa.binary())])
                ).drop_columns(["low"])
        give_back_memory()
    return run


FOUND = ("anchor bigint, content bigint, first int, last int, shards int, part int, "
         "strings binary, contents binary, places binary")


def _search_shard(rows: list[dict], length: int) -> Iterator[dict]:
    """Repeated strings of a shard as ranges of starts; strings of split anchors for the merge."""
    rows = list({(r["anchor"], r["content"]): r for r in rows}.values())
    array = SuffixArray([r["bytes"] for r in rows], length)
    first, last = true_runs(array.repeated, np.append(array.start, len(array.text)))
    owner = np.searchsorted(array.start, first, "right") - 1
    for i, a, b in zip(owner.tolist(), (first - array.start[owner]).tolist(),
                       (last - array.start[owner]).tolist()):
        yield {"anchor": rows[i]["anchor"], "content": rows[i]["content"], "first": a, "last": b}
    split: dict[int, list[int]] = {}
    for i, r in enumerate(rows):
        if r["shards"] > 1:
            split.setdefault(r["anchor"], []).append(i)
    if not split:
        return
    data = np.frombuffer(b"\0".join([*(r["bytes"] for r in rows), b""]), np.uint8)
    whole = np.flatnonzero(array.left >= length)
    hashes = range_hashes(byte_codes(lower=False)[data], whole, whole + length)
    owner = np.searchsorted(array.start, whole, "right") - 1
    for anchor, members in split.items():
        own = np.isin(owner, members)
        strings, at = np.unique(hashes[own], return_index=True)
        place, holder = (whole - array.start[owner])[own][at], owner[own][at]
        contents = np.array([r["content"] for r in rows])[holder]
        shards = rows[members[0]]["shards"]
        part = (strings % np.uint64(shards)).astype(np.int64)
        for p in range(shards):
            use = part == p
            yield {"anchor": anchor, "shards": shards, "part": p, "strings": strings[use].tobytes(),
                   "contents": contents[use].tobytes(), "places": place[use].tobytes()}


def _search_shards(length: int):
    """Gather rows that come ordered by shard into suffix arrays of bounded size."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("first", pa.int32()),
                        ("last", pa.int32()), ("shards", pa.int32()), ("part", pa.int32()),
                        ("strings", pa.binary()), ("contents", pa.binary()), ("places", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size, shard = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                here = row["anchor"], row["shard"]
                if size >= SHARD_BYTES and here != shard:
                    yield pa.RecordBatch.from_pylist(list(_search_shard(held, length)), schema)
                    held, size = [], 0
                held.append(row)
                size, shard = size + len(row["bytes"]), here
        if held:
            yield pa.RecordBatch.from_pylist(list(_search_shard(held, length)), schema)
            held.clear()
        give_back_memory()
    return run


def _merge(table: pa.Table) -> pa.Table:
    """Strings of an anchor that several shards hold, found in each by binary search."""
    runs = [tuple(np.frombuffer(r[c], kind) for c, kind in
                  (("strings", np.uint64), ("contents", np.int64), ("places", np.int64)))
            for r in table.select(["strings", "contents", "places"]).to_pylist()]
    values, count = np.unique(np.concatenate([r[0] for r in runs]), return_counts=True)
    hits = [member(strings, values[count > 1])[0] for strings, _, _ in runs]
    content = np.concatenate([r[1][hit] for r, hit in zip(runs, hits)])
    place = np.concatenate([r[2][hit] for r, hit in zip(runs, hits)])
    return pa.table({"anchor": pa.array([table.column("anchor")[0].as_py()] * len(place), pa.int64()),
                     "content": content, "first": place.astype(np.int32),
                     "last": (place + 1).astype(np.int32)})


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Per different text (``a``, ``b``): ranges of the starts of its repeated strings.

    ``texts`` has the key columns ``a`` and ``b`` and ``text``.
    """
    tables = Scratch(texts.sparkSession, "repeated_text")
    every = tables.save(texts.mapInArrow(_stretches(length), "anchor bigint, content bigint, a bigint, b bigint, "
                                                             "low int, n int"), "stretches")
    often = tables.save(every.groupBy("anchor").count().where("count > 1"), "often")
    shared = tables.save(join_frequent(every, often.select("anchor"), ["anchor"],
                                       often.where(F.col("count") * FREQUENT > every.count())), "shared")
    tables.drop("stretches", "often")

    different = tables.save(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.first("a").alias("a"), F.first("b").alias("b"),
        F.first("low").alias("low"), F.first("n").alias("n")), "different")
    shards = (different.groupBy("anchor").agg(F.count("*").alias("different"))
                       .where("different > 1")
                       .withColumn("shards", F.ceil(F.col("different") / SHARD_STRETCHES).cast("int")))
    wanted = join_frequent(different, shards.drop("different"), ["anchor"],
                           shards.where(F.col("different") * FREQUENT > different.count()))
    wanted = tables.save(wanted.groupBy("a", "b").agg(
        F.collect_list(F.struct("anchor", "content", "low", "n", "shards")).alias("wanted")), "wanted")
    cut = (texts.join(wanted, ["a", "b"]).select("text", "wanted")
                .mapInArrow(_cut_out(length), "anchor bigint, content bigint, n int, shards int, bytes binary")
                .withColumn("shard", F.pmod("content", "shards")))
    found = tables.save(cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                           .mapInArrow(_search_shards(length), FOUND), "found")
    tables.drop("wanted")
    merged = (found.where("shards > 1").select("anchor", "part", "strings", "contents", "places")
                   .groupBy("anchor", "part")
                   .applyInArrow(_merge, "anchor bigint, content bigint, first int, last int"))
    copied = different.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"),
                                                  F.col("n").alias("last"))
    ranges = tables.save(found.where("first is not null").select("anchor", "content", "first", "last")
                              .unionByName(merged).unionByName(copied), "ranges")
    tables.drop("found")
    starts = join_frequent(shared, ranges, ["anchor", "content"],
                           different.where(F.col("copies") * FREQUENT > shared.count())).select(
        "a", "b", (F.col("low") + F.col("first")).alias("first"), (F.col("low") + F.col("last")).alias("last"))
    twice = texts.groupBy("a", "b").count().where("count > 1").select(
        "a", "b", F.lit(0).alias("first"), F.lit(2**31 - 1).alias("last"))
    return (starts.unionByName(twice).groupBy("a", "b")
                  .agg(F.collect_set(F.struct("first", "last")).alias("starts")))


def _remove(length: int, words: int):
    """Cut the repeated strings out of each text, where they make up at least so many words."""
    def compute(block: TextBlock, rows: pa.RecordBatch) -> list[pa.Array]:
        spans, kept = [], []
        data = block.data.tobytes()
        for d, starts in enumerate(rows.column("_starts").to_pylist()):
            text = data[block.offsets[d]:block.offsets[d + 1]]
            found: list[dict] = []
            for r in sorted(starts or [], key=lambda r: r["first"]):
                end = min(r["last"] + length - 1, len(text))
                if end - r["first"] < length:
                    continue
                if found and r["first"] <= found[-1]["end"]:
                    found[-1]["end"] = max(end, found[-1]["end"])
                else:
                    found.append({"start": r["first"], "end": end})
            if words:
                found = [s for s in found if len(text[s["start"]:s["end"]].split()) >= words]
            edges = [0, *(x for s in found for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(found)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
    return compute


def remove_repeated_text(docs: DataFrame, text_col: str = "text", length: int = LENGTH,
                         words: int = 0) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``: each text without its repeated strings.

    A byte goes if it is in a string of ``length`` bytes that also starts
    anywhere else in the column, in the same text or another; strings may
    overlap and never cross texts. Texts are taken as UTF-8. Where such strings
    cover fewer than ``words`` words in a row, whole or in part, they stay.

    NULL counts as the empty text; texts shorter than ``length`` are kept
    whole. Repeated rows are repeats of each other and lose all their text if
    it is long enough. Columns named like an added column are replaced.
    """
    ship_package()
    key = text_key(text_col)
    texts = docs.select(key["a"].alias("a"), key["b"].alias("b"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    starts = Scratch(docs.sparkSession, "repeated_starts").save(repeated_starts(texts, length), "starts").toDF("_a", "_b", "_starts")
    joined = docs.join(starts, (key["a"] == F.col("_a")) & (key["b"] == F.col("_b")), "left")
    return map_blocks(joined.drop("_a", "_b"), text_col,
                      "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
                      _remove(length, words)).drop("_starts")


def whole_characters(text: str) -> Column:
    """Bytes as text, without characters of which a cut left only a part."""
    valid = F.is_valid_utf8(F.col(text).cast("string"))
    return F.when(valid, F.col(text).cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col(text).cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("")))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_text(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"))
