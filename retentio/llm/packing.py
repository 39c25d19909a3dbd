"""Packing token sequences with the sum-of-squares rule.

Texts become token ids followed by an end id.  Only texts longer than a sequence
are cut, so that all their pieces but the first fill a sequence.  Every piece
then goes where the sum over all gaps of (open sequences with that gap)^2 becomes
smallest.  This keeps a varied stock of gaps, so later pieces find exact fits.
"""

from __future__ import annotations

import base64
import functools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import stored

#: How byte-level pair encoding cuts text before merging: contractions, letters, digits, signs, blanks.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space so long that the cutting pattern would run out of stack.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@dataclass
class Encoder:
    """Byte-pair encoding of whole texts, and of single pieces that are not cut first."""

    texts: tiktoken.Encoding
    pieces: tiktoken.Encoding


@functools.cache
def load_encoding(ranks_file: str) -> Encoder:
    """The byte-pair encoding of a file with one base64 token and its id a line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    special = {SPECIAL: len(ranks)}
    return Encoder(*(tiktoken.Encoding("ranks", pat_str=cut, mergeable_ranks=ranks, special_tokens=special)
                     for cut in (WORDS, r"[\s\S]+")))


def token_ids(encoder: Encoder, text: str) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit numbers.

    A long blank is one piece, but for its last character if text follows.
    """
    ids, done = [], 0
    for blank in LONG_BLANK.finditer(text):
        start, end = blank.span()
        if end < len(text) and not text.startswith(SPECIAL, end):
            end -= 1
        ids += [encoder.texts.encode_to_numpy(text[done:start], allowed_special="all"),
                encoder.pieces.encode_to_numpy(text[start:end])]
        done = end
    ids.append(encoder.texts.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(ids).astype("<u4").tobytes()


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The pieces of each text: id, piece, start, length, ids_crc32 and, if wanted, ids.

    A null text counts as empty and gives one piece that holds only the end id.
    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                ids = token_ids(encoding, text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]), ids[4 * a:4 * b] if keep_ids else None)
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, crc, own = zip(*rows) if rows else [()] * 6
            columns = [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(own, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        after = count[:capacity + 1 - size]
        # Moving a sequence from gap g to g - size changes the sum by 2 (count[g - size] - count[g] + 1).
        change = np.where(count[size:] > 0, after - count[size:] + 1, np.iinfo(np.int64).max)
        best = int(change.argmin())
        fresh = count[capacity - size] if size < capacity else -1
        if change[best] <= fresh:
            gap = best + size
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The better of two packings: lengths as they come, or longest first."""
    order = np.argsort(-lengths, kind="stable")
    as_given, longest_first = sum_of_squares_fit(lengths, capacity), sum_of_squares_fit(lengths[order], capacity)
    if as_given[0].max(initial=-1) <= longest_first[0].max(initial=-1):
        return as_given
    back = np.argsort(order)
    return longest_first[0][back], longest_first[1][back]


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = 60_000) -> DataFrame:
    """``pieces`` with the sequence_id and the gapless offset of each.

    Pieces are dealt out by a hash into groups of about ``pieces_per_task``, each
    packed by one task in the order of that hash.  The last, part-filled sequences
    of a group are all that dealing out costs.  Repeated pieces are all packed.
    """
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    names = [f"{c} {t}" for c, t in pieces.dtypes]

    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = fewest_sequences(lengths, capacity)
        return (table.drop_columns(["task"]).append_column("sequence_id", pa.array(sequence * tasks + key[0].as_py()))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(tasks)).cast("int"))
    return dealt.groupBy("task").applyInArrow(run, ", ".join([*names, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of every text with its place in a sequence of ``capacity`` tokens."""
    pieces = stored(token_pieces(docs, ranks_file, id_col, text_col, capacity, keep_ids=keep_ids), "pieces")
    return pack(pieces, capacity)
