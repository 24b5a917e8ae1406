"""Packing of tokenised documents into training sequences of a fixed length.

Documents go longest first into the open sequence that leaves the squared numbers of open
sequences per residual gap smallest in sum; a new sequence opens only when none has room.
Keeping the gaps even in number leaves a fitting gap for whatever length comes next.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import extended, store
from hourcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 10_000  # packed together in one task

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster encoder fails on runs of about a million blanks.
LONG_BLANKS = 100_000


def load_encoder(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], list[int]]:
    """Encode texts as ``<name>.json`` does, several times faster by its ranks in ``<name>.tiktoken``.

    Texts that hold one of the tokenizer's added tokens, or ``LONG_BLANKS`` blanks in a row,
    are left to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    # Tried only where a run starts, so that many runs just short of it take no longer.
    long_blanks = re.compile(rf"(?<!\s)\s{{{LONG_BLANKS}}}")

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_BLANKS and long_blanks.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenised_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, with_tokens: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``END_ID`` and cut what is longer than a sequence.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers), and these bytes themselves as ``tokens`` if
    wanted.  Only a first piece can be shorter than a sequence.  Null texts count as empty and give one piece of one token.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["tokens"] if with_tokens else [])]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_dir)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                cuts = [*range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip([0, *cuts], cuts)):
                    source.append(i)
                    tokens = ids[start:end].tobytes()
                    rows.append((piece, start, end - start, zlib.crc32(tokens), *([tokens] if with_tokens else [])))
            if rows:
                made = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *made], names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + (", tokens binary" if with_tokens else "")
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each length, none longer than ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        rests = np.flatnonzero(counts[n:])
        if len(rests):
            # Change in the sum of squares when a sequence's gap shrinks from rest + n to rest.
            change = 2 * (counts[rests] - counts[rests + n] + 1)
            change[rests == 0] = 1 - 2 * counts[n]  # a full sequence is open no more
            rest = int(rests[change.argmin()])
            at = open_[rest + n].pop()
            counts[rest + n] -= 1
        else:
            at, rest = opened, capacity - n
            opened += 1
        sequence[i], offset[i] = at, capacity - rest - n
        if rest:
            counts[rest] += 1
            open_[rest].append(at)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Rows are packed in groups of about ``GROUP_PIECES``, each in a task of its own.  What is in
    part-filled sequences is then packed again in fewer groups, until one group holds it all.
    That ends early where most sequences stay part-filled, because few lengths fit together.
    ``pieces`` must be a stored table, so that its rows stay in their groups when a task runs
    again.  Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = extended(pieces.schema, "sequence_id long, offset long")

    def packed(rows: DataFrame, groups: int, turn: int) -> DataFrame:
        def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
            return rows.drop(columns="_group").assign(sequence_id=(turn << 58) + (int(key[0]) << 32) + sequence, offset=offset)

        grouped = rows.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        return grouped.groupBy("_group").applyInPandas(pack, schema)

    groups, turn, done = -(-pieces.count() // GROUP_PIECES) or 1, 0, None
    while groups > 1:
        now = store(packed(pieces, groups, turn), "sequences")
        part_filled = now.groupBy("sequence_id").agg(F.sum("length").alias("filled")).where(F.col("filled") < capacity).select("sequence_id")
        part_filled = store(part_filled, "part_filled")
        full = now.join(part_filled, "sequence_id", "left_anti").select(schema.names)
        done = full if done is None else done.union(full)
        pieces = store(now.join(part_filled, "sequence_id", "left_semi").drop("sequence_id", "offset"), "token_pieces")
        fewer, turn = -(-pieces.count() // GROUP_PIECES) or 1, turn + 1
        if fewer >= groups:
            break
        groups = fewer
    last = packed(pieces, groups, turn)
    return last if done is None else done.union(last)


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, with_tokens: bool = False) -> DataFrame:
    """Where each document's tokens go, and the tokens themselves if wanted: a loader can then read sequences from this alone.

    Packing needs lengths only, so tokens are joined to their places at the end.
    """
    pieces = tokenised_pieces(documents, tokenizer_dir, capacity, with_tokens)
    if not with_tokens:
        return pack_pieces(store(pieces, "token_pieces"), capacity)
    pieces = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "token_pieces")
    placed = pack_pieces(pieces.select("_row", "length"), capacity).drop("length")
    return pieces.join(placed, "_row").drop("_row")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; the tokenizer's folder defaults to TOKENIZER_DIR."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
