"""Near-duplicate documents by MinHash bands, odd sketches and exact set checks.

1. A document becomes its set of word shingles.  Equal sets are one node.
2. MinHash bands propose families: nodes that share a band value, directly or
   through others.
3. A family is compared inside tasks.  The MinHash samples of a node are folded
   into an odd sketch, a bitmap of parities.  The bits in which two sketches
   differ estimate the similarity of the sets and rule out most pairs; the rest
   are counted exactly on the full sets.  Nodes already joined are not compared
   again, and only links that join two groups leave the task, so the output is
   linear in the family however many pairs are alike.
4. Connected components of these links are the groups of near copies.

A family too large for one task is cut into blocks; each pair of blocks meets in
one task, so no comparison is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import mix, shingle_hashes, stored, text_key, without_rows, word_hashes
from retentio.llm.components import connected_components

#: 24 bands of 4 samples: two sets of similarity 0.8 share no band once in 300,000 pairs.
BANDS, BAND_ROWS = 24, 4
SKETCH_BITS = 512
#: Estimates this far under the wanted similarity are ruled out (over five standard deviations).
MARGIN = 0.27
_SAMPLES = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(7).integers(0, 2**63, _SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest scrambled shingle under each of the sample functions."""
    low = np.full(_SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[None, at:at + 2048] * _FACTORS[:, None]).min(1), out=low)
    return low


def band_values(low: np.ndarray) -> np.ndarray:
    rows = low.reshape(BANDS, BAND_ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        out = mix(out * np.uint64(31) + rows[:, i])
    return out


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """Bit i is 1 if an odd number of (sample, value) pairs hash to it."""
    places = mix(low + np.arange(_SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one sketch to each of ``others`` from the count of differing bits."""
    differ = np.bitwise_count(one ^ others).sum(1, dtype=np.int64)
    share = np.minimum(2 * differ / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-share) / (4 * _SAMPLES)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_hashes(word_hashes(text), shingle_words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_values(min_hashes(shingles)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "key", "n_shingles", "node", "bands"])
    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(word_hashes(t), shingle_words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "family", "blocks")), pa.array(sets, pa.binary())],
                ["node", "family", "blocks", "shingles"])
    return run


def joining_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) of similarity >= percent that join all members such links connect.

    ``side`` is 0 for all members, or 0 and 1 to compare only across two blocks.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.stack([odd_sketch(min_hashes(s)) for s in sets])
    present = np.zeros(len(values), np.int64)
    group, links = np.arange(len(sets)), []
    across = side.any()
    for i in range(len(sets)):
        if across and side[i]:
            continue
        others = (side == 1) if across else (np.arange(len(sets)) > i)
        others &= (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        near = np.flatnonzero(others)
        near = near[estimated_similarity(sketches[i], sketches[near]) >= percent / 100 - MARGIN]
        if not len(near):
            continue
        mine = ids[starts[i]:starts[i] + sizes[i]]
        present[mine] = 1
        common = np.array([present[ids[starts[j]:starts[j] + sizes[j]]].sum() for j in near])
        present[mine] = 0
        for j in near[100 * common >= percent * (sizes[i] + sizes[near] - common)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        low, high = key[1].as_py(), key[2].as_py()
        side = (np.array(table.column("block").to_pylist()) == high).astype(int) * (low != high)
        links = joining_links(sets, side, percent)
        nodes = table.column("node").to_pylist()
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()),
                         "b": pa.array([nodes[j] for _, j in links], pa.binary())})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, block_shingles: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike, directly or through others.

    Returns per input row: id, key (of the text), n_shingles, component_id (the
    smallest id of its group) and kept (its id is that smallest).  Words are runs
    of non-blank characters, A-Z lower-cased.  A text with fewer words than a
    shingle is one shingle; a null or empty text has none and stands alone.
    Repeated rows share their group and their decision.  A null id counts only if
    its group has no other.  ``block_shingles`` bounds what one task compares.
    """
    texts = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures(shingle_words),
                                     f"id {id_type}, key long, n_shingles long, node binary, bands array<long>"),
                    "shingle-signatures")

    nodes = signed.where("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"),
        F.min(F.struct("id", "key")).alias("source"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(shared, "band").where("node <> first")
                                    .select(F.col("node").alias("a"), F.col("first").alias("b")))

    members = stored(families.join(nodes.select("node", "n_shingles", "source"), "node"), "family-members")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select(
        "node", F.col("component").alias("family"), "blocks", F.col("source.id").alias("of_id"),
        F.col("source.key").alias("of_key"))
    full = (texts.join(members, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")))
            .select("node", "family", "blocks", "text")
            .mapInArrow(_full_sets(shingle_words), "node binary, family binary, blocks int, shingles binary"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (full.withColumn("block", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("node", "family", "block", "shingles", F.least("block", "other").alias("low"),
                   F.greatest("block", "other").alias("high")))
    links = met.groupBy("family", "low", "high").applyInArrow(_compare(percent), "a binary, b binary")
    groups = connected_components(links)

    labelled = signed.select("id", "key", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "id", "key", "n_shingles",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"),
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document left of every group of near copies, all columns kept."""
    found = near_duplicates(docs, id_col, text_col, **options)
    return without_rows(docs, found.where("not kept"), id_col, text_col)
