"""How document filters overlap: what each removes first, alone or in vain, in every order.

A text is measured by a table-driven transducer.  It reads the UTF-8 bytes once, is
either between words or inside one, and its output tables say for each state and byte
whether a word starts or ends and whether the byte is a capital, a symbol or the first
of a code point.  The word spans go into a hash table that compares the bytes of words
with equal hashes, so distinct words are counted exactly.

Which filters a document fails is one small number.  All orders of the filters are then
worked out from the counts of these numbers, never from the documents again.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import stored

#: Conditions under which a document fails a filter, over the columns that ``measure`` returns.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "copied",
}
SYMBOLS = b"#$%&*|"

STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
_BYTE = np.arange(256)
#: The next state: 1 inside a word, 0 on ASCII white space.
_INSIDE = ((_BYTE != 32) & ((_BYTE < 9) | (_BYTE > 13))).astype(np.uint8)
_ALWAYS = (CAPITAL * ((_BYTE >= 65) & (_BYTE <= 90)) + CODE_POINT * (_BYTE & 0xC0 != 0x80)
           + SYMBOL * np.isin(_BYTE, list(SYMBOLS)))
#: The output for [state, byte].
_OUTPUT = np.stack([_ALWAYS + STARTS * _INSIDE, _ALWAYS + ENDS * (1 - _INSIDE)]).astype(np.uint8)
_HOLDS = np.arange(32)[:, None] & np.array([STARTS, CAPITAL, CODE_POINT, SYMBOL]) > 0
_PIECE = 1 << 20


def transduce(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, capitals, code points, symbols and distinct words of a UTF-8 text."""
    data, state, outputs, seen = np.frombuffer(text, np.uint8), 0, np.zeros(32, np.int64), set()
    open_at = 0
    for at in range(0, len(data), _PIECE):
        piece = data[at:at + _PIECE]
        states = np.append(np.uint8(state), _INSIDE[piece])
        output = _OUTPUT[states[:-1], piece]
        outputs += np.bincount(output, minlength=32)
        starts, ends = (at + np.flatnonzero(output & flag) for flag in (STARTS, ENDS))
        if state:
            starts = np.append(open_at, starts)
        seen.update(text[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        state = int(states[-1])
        open_at = int(starts[-1]) if state else 0
    if state:
        seen.add(text[open_at:])
    words, capitals, code_points, symbols = (outputs @ _HOLDS).tolist()
    return words, capitals, code_points, symbols, len(seen)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "n_capitals", "n_code_points", "n_symbols", "n_distinct"]
    for batch in batches:
        texts = batch.column("text").to_pylist()
        counts = np.array([transduce(t) for t in texts], np.int64).reshape(-1, 5)
        digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), *(pa.array(c) for c in counts.T), pa.array(digests, pa.binary())],
            ["id", "part", *names, "digest"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per document: id, part, n_words, n_capitals, n_code_points, n_symbols, n_distinct and copied.

    A null text counts as empty, a null part as an empty string.  ``copied`` says
    that a row with a smaller id has the identical text; a null id counts as the
    largest.  Rows repeated with the same id and text are no copies of each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
                        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(
        _measured, f"id {kind}, part string, n_words long, n_capitals long, n_code_points long, n_symbols long, "
                   "n_distinct long, digest binary"), "text-measures")
    # Only the first document of each text is looked up, by its own id, so many copies meet in no task.
    first = found.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "of")
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("of"))
    return found.join(first, same, "left").withColumn("copied", F.col("of").isNull()).drop("first_id", "of", "digest")


def failed_filters(measured: DataFrame, filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """``measured`` with ``failed``: bit i is set if the document fails the i-th filter."""
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def order_effects(judged: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part.

    ``judged`` has part, failed, good and toxic (booleans; null counts as false), and
    ``letters`` names the filters by one letter each.  Returns for each part, every
    filter_order and step the document counts kept (after it), removed (by it),
    redundant (it would remove them, but an earlier filter has), unique_fails (no
    other filter removes them), good_lost and toxic_lost (of those removed), and
    shapley (what the step's filter removes, summed over all orders).  An empty
    table has no parts and gives no rows.
    """
    size = len(letters)
    cells = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one entry for each combination of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    orders = F.array(*(F.lit("".join(p)) for p in itertools.permutations(letters)))
    steps = parts.select("part", "cells", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))

    bit = f"shiftleft(1, instr('{letters}', substr(filter_order, {{}}, 1)) - 1)"
    steps = steps.withColumn("own", F.expr(bit.format("step"))).withColumn("earlier", F.expr(
        f"aggregate(sequence(1, {size}), 0, (bits, i) -> bits + if(i < step, {bit.format('i')}, 0))"))

    def total(condition: str, counted: str = "c.n"):
        return F.expr(f"aggregate(cells, 0L, (sum, c) -> sum + if({condition}, {counted}, 0L))")

    removed = "c.failed & own > 0 and c.failed & earlier = 0"
    return steps.select(
        "part", "filter_order", "step", total("c.failed & (own | earlier) = 0").alias("kept"),
        total(removed).alias("removed"), total("c.failed & own > 0 and c.failed & earlier > 0").alias("redundant"),
        total("c.failed = own").alias("unique_fails"), total(removed, "c.good").alias("good_lost"),
        total(removed, "c.toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same share of all orders.
        total("c.failed & own > 0", f"c.n * {math.factorial(size)} div bit_count(c.failed)").alias("shapley"))
