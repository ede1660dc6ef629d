"""Byte-pair encoding and decoding of whole texts, cut at boundaries that no token can cross.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged, so the text may be cut between them. Cuts are taken where the
second byte is a space, since the tokenizer's own splitting starts afresh
there. The pieces are encoded independently, each distinct piece of a block
once, and their ids are put together again.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import SPACES, TextBlock, gather_ranges, map_blocks
from marquee.sources.files import read_table

#: Pieces encoded at a time; their encodings take far more memory than their ids.
PIECES = 1 << 13


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id of a byte-level tokenizer, given its JSON text."""
    tokenizer, codes = json.loads(definition), byte_characters()
    vocabulary = {i: bytes(codes[c] for c in t) for t, i in tokenizer["model"]["vocab"].items()}
    for token in tokenizer["added_tokens"]:
        vocabulary[token["id"]] = token["content"].encode()
    return [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """``cuts[a, b]``: byte ``b`` is a space and never follows ``a`` inside a token."""
    cuts = np.tile(SPACES, (256, 1))
    for token in tokens:
        pair = np.frombuffer(token, np.uint8)
        cuts[pair[:-1], pair[1:]] = False
    return cuts


def cut(block: TextBlock, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each piece, and the first piece of each text (with the end appended)."""
    data = block.data
    starts = np.flatnonzero(cuts[data[:-1], data[1:]]) + 1
    filled = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
    starts = np.union1d(starts, filled).astype(np.int64)
    return starts, np.searchsorted(starts, block.offsets)


def _encoder(definition: Broadcast[str], cuts: Broadcast[np.ndarray]):
    made = []

    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        if not made:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            made.append(tokenizer)
        start, first = cut(block, cuts.value)
        end = np.append(start[1:], len(block.data)) if len(start) else start
        _, at, piece = np.unique(block.span_hashes(start, end), return_index=True,
                                 return_inverse=True)
        text = block.data.tobytes()
        length, flat = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
        for low in range(0, len(at), PIECES):
            part = at[low:low + PIECES]
            coded = made[0].encode_batch_fast([text[a:b].decode() for a, b in zip(start[part], end[part])],
                                              add_special_tokens=False)
            ids = [c.ids for c in coded]
            length.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), "<u4", int(length[-1].sum())))
        length, flat = np.concatenate(length), np.concatenate(flat)
        taken = length[piece]
        tokens = flat[gather_ranges((np.cumsum(length) - length)[piece], taken)]
        bounds = np.concatenate([[0], np.cumsum(taken)])[first]
        return [pa.array(np.diff(bounds)), _binary(tokens, bounds * 4)]

    return compute


def _decoder(tokens: Broadcast[list[bytes]]):
    made = []

    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        if not made:
            length = np.fromiter(map(len, tokens.value), np.int64, len(tokens.value))
            made.extend([np.frombuffer(b"".join(tokens.value), np.uint8),
                         np.cumsum(length) - length, length])
        flat, start, length = made
        ids = np.frombuffer(block.data.tobytes(), "<u4")
        data = flat[gather_ranges(start[ids], length[ids])]
        bounds = np.concatenate([[0], np.cumsum(length[ids])])[block.offsets // 4]
        text = data.tobytes()
        return [pa.array([text[a:b].decode("utf-8", "replace")
                          for a, b in zip(bounds[:-1], bounds[1:])], pa.string())]

    return compute


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)),
                                  pa.py_buffer(values.tobytes())])


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, the ids packed as little-endian 32-bit integers.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read by
    the calling process alone. Ids equal those of the ``tokenizers`` library
    for the whole text without added special tokens, truncation or padding.
    NULL and empty texts have no tokens. Columns of the same names are replaced.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    cuts = certain_cuts(token_bytes(definition))
    return map_blocks(docs, text_col, "n_tokens bigint, token_ids binary",
                      _encoder(context.broadcast(definition), context.broadcast(cuts)))


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the packed token ids; NULL ids give the empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = token_bytes(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return map_blocks(docs, ids_col, "decoded string", _decoder(shared))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode(docs, path).drop("text")
    return decode(coded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
