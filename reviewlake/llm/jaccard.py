"""Similarity join on word n-grams: which documents share most of their text.

Two texts are linked when the Jaccard similarity of their sets of five-word
n-grams is at least 0.8.  The join runs in four steps, none of which makes a
row per pair:

1. Texts with the same n-gram set form a class; only its first document goes
   on, so a thousand copies cost as much as one.
2. MinHash signatures are cut into bands.  Documents that agree on a whole
   band meet on its hash; each is tied to the first document there, and the
   connected ones form a candidate group.  The number of bands and rows per
   band follow from the recall asked for.
3. Inside a group every pair is verified on the full n-gram sets.  A group that
   is large, by documents or by bytes, is cut into blocks and each pair of
   blocks is a task of its own.
4. A task returns link counts per document and a spanning tree of the links
   it found, from which the linked classes are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text import TextBlock, mix, ngram_hashes, per_text_sum, seeded, text_blocks, word_hashes
from reviewlake.operators.components import connected_components
from reviewlake.sources import scratch

# Longest MinHash signature; the most selective bands that fit are taken.
SIGNATURE = 256
# Documents and bytes of text per block of a large candidate group.
BLOCK_DOCUMENTS = 1000
BLOCK_TEXT_BYTES = 8 << 20
# Ids are hashed into so many buckets to tell most documents outside of candidate groups.
ID_BUCKETS = 1 << 20


def band_shape(similarity: float, recall: float, signature: int = SIGNATURE) -> tuple[int, int]:
    """(bands, rows per band) that find a pair of just that similarity with probability ``recall``.

    More rows per band let fewer unlike pairs through but need more bands for the
    same recall; the longest rows whose signature fits are chosen.
    """
    for rows in range(64, 0, -1):
        miss = 1 - similarity**rows
        bands = int(np.ceil(np.log(1 - recall) / np.log(miss))) if miss > 0 else 1
        if bands * rows <= signature:
            return bands, rows
    raise ValueError("no bands reach this recall within the signature")


def ngram_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as hashes, and each text's bounds among them.

    A text with fewer than ``n`` words has one n-gram, all its words; a text
    without words has none.
    """
    words, bounds = word_hashes(block)
    grams, edges = ngram_hashes(words, bounds, n)
    counts = np.diff(edges)
    brief = np.flatnonzero((counts == 0) & (np.diff(bounds) > 0))
    doc = np.concatenate([np.repeat(np.arange(block.rows), counts), brief])
    # Brief texts: a running hash over their one to n - 1 words.
    whole = np.array([_sequence_hash(words[bounds[i] : bounds[i + 1]]) for i in brief], np.uint64)
    grams = np.concatenate([grams, whole])
    _, first = np.unique(mix(grams + mix(doc.astype(np.uint64))), return_index=True)
    first = first[np.argsort(doc[first], kind="stable")]
    return grams[first], np.searchsorted(doc[first], np.arange(block.rows + 1))


def _sequence_hash(words: np.ndarray) -> np.uint64:
    total = seeded(7, 1)
    for w in words:
        total = mix(total + w)
    return total[0]


def band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band (texts without n-grams get zeros)."""
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    small = (grams >> np.uint64(32)).astype(np.uint32)
    factors = (seeded(11, bands * rows) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (seeded(12, bands * rows) >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][filled]
    for band in range(bands):
        total = np.full(len(filled), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            total = mix(total + np.minimum.reduceat(small * factors[k] + shifts[k], starts))
        out[filled, band] = total
    return out


def similarity_join(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Link documents whose sets of word ``n``-grams have at least this Jaccard similarity.

    Returns one row per document: the id column, class_id (the smallest id of all
    documents it is linked to directly or through others, itself included) and
    n_links (long), the number of other documents it is linked to directly.

    ``recall`` is the chance of finding a link that only just reaches
    ``similarity``; closer pairs are found with a higher one, equal n-gram sets
    always.  Texts of fewer than ``n`` words are compared as a whole.  Null texts
    and texts without words link to nothing.  Ids are expected to be unique: a
    repeated row is returned again and counts as one more copy of its text.
    Rows without an id are left out, and other columns are not looked at.
    """
    bands, rows = band_shape(similarity, recall)
    own = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = own.schema["id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                grams, bounds = ngram_sets(block, n)
                hashes = band_hashes(grams, bounds, bands, rows).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array(np.diff(bounds)),
                        # Two sums over the distinct n-grams stand for the set.
                        pa.array(per_text_sum(grams, bounds).view(np.int64)),
                        pa.array(per_text_sum(mix(grams), bounds).view(np.int64)),
                        pa.array(np.diff(block.offsets)),
                        pa.FixedSizeListArray.from_arrays(pa.array(hashes.ravel()), bands).cast(pa.list_(pa.int64())),
                    ],
                    ["id", "n_grams", "set_a", "set_b", "n_bytes", "bands"],
                )

    signatures = scratch.written(
        own.mapInArrow(
            signed, f"id {id_type}, n_grams long, set_a long, set_b long, n_bytes long, bands array<long>"
        ),
        "signatures",
    )
    of_set = ["n_grams", "set_a", "set_b"]
    with_words = signatures.where("n_grams > 0")
    classes = scratch.written(
        with_words.groupBy(*of_set).agg(
            F.min("id").alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("n_bytes").alias("n_bytes"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    groups = _candidate_groups(classes)
    linked = scratch.written(_verified_links(own, groups, n, similarity), "links")
    links = linked.where("other IS NULL").groupBy("first").agg(F.sum("links").alias("links"))
    trees = linked.where("other IS NOT NULL").select(F.col("first").alias("a"), F.col("other").alias("b"))
    merged = connected_components(trees).withColumnRenamed("node", "first")
    described = classes.join(links, "first", "left").join(merged, "first", "left").select(
        *of_set,
        F.coalesce("component", "first").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    found = with_words.select("id", *of_set).join(described, of_set)
    alone = signatures.where("n_grams = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.select("id", "class_id", "n_links").union(alone).withColumnRenamed("id", doc_id)


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(first, copies, n_bytes, group) of the classes that share a band with another one."""
    banded = classes.select("first", F.posexplode("bands").alias("band", "hash"))
    meeting = (
        banded.groupBy("band", "hash")
        .agg(F.min("first").alias("a"), F.count(F.lit(1)).alias("met"))
        .where("met > 1")
        .drop("met")
    )
    ties = banded.join(meeting, ["band", "hash"]).where("first <> a").select("a", F.col("first").alias("b")).distinct()
    groups = connected_components(ties).withColumnsRenamed({"node": "first", "component": "group"})
    return scratch.written(groups.join(classes.select("first", "copies", "n_bytes"), "first"), "candidate-groups")


def _verified_links(docs: DataFrame, groups: DataFrame, n: int, similarity: float) -> DataFrame:
    """Link counts (other is null) and spanning edges (first, other) of all candidate groups."""
    blocks = F.ceil(
        F.greatest(F.count(F.lit(1)) / F.lit(BLOCK_DOCUMENTS), F.sum("n_bytes") / F.lit(BLOCK_TEXT_BYTES))
    ).cast("int")
    sizes = groups.groupBy("group").agg(F.greatest(blocks, F.lit(1)).alias("blocks"))
    placed = groups.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    # Most texts are in no group: a table of hashed ids, of bounded size, keeps them from moving.
    bucket = F.pmod(F.xxhash64("first"), F.lit(ID_BUCKETS)).alias("bucket")
    near = docs.withColumnRenamed("id", "first").select("*", bucket)
    near = near.join(F.broadcast(groups.select(bucket).distinct()), "bucket", "left_semi")
    texts = near.join(placed.hint("merge"), "first").dropDuplicates(["first"])
    # A document meets its own block and every other one: each pair of blocks is one task's work.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = texts.select("first", "copies", "text", "group", "own", other).select(
        "first", "copies", "text", "group", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    id_type = docs.schema["id"].dataType.simpleString()

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        return verified_block(rows, n, similarity, None if low == high else (rows["own"] == low).to_numpy())

    return paired.groupBy("group", "low", "high").applyInPandas(verify, f"first {id_type}, other {id_type}, links long")


def verified_block(rows: pd.DataFrame, n: int, similarity: float, in_low: np.ndarray | None) -> pd.DataFrame:
    """Verify all pairs of a block, or, given who is in the lower one, all pairs between two blocks."""
    sets = [ngram_sets(block, n) for block in text_blocks(pa.array(rows["text"], pa.large_string()))]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in sets])
    _, grams = np.unique(np.concatenate([g for g, _ in sets]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    copies = rows["copies"].to_numpy()
    total = np.zeros(len(rows), np.int64)
    parent = np.arange(len(rows))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # Documents by set size: a partner of i has at least similarity * |i| n-grams.
    order = np.argsort(sizes, kind="stable")
    grams = np.concatenate([grams[starts[i] : starts[i + 1]] for i in order])
    sizes = sizes[order]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    present = np.zeros(int(grams.max()) + 1, np.int32)
    tree = []
    for k in range(1, len(order)):
        least = int(np.searchsorted(sizes, np.ceil(similarity * sizes[k] - 1e-9)))
        if least >= k:
            continue
        mine = grams[starts[k] : starts[k + 1]]
        present[mine] = 1
        shared = np.add.reduceat(present[grams[starts[least] : starts[k]]], starts[least:k] - starts[least])
        present[mine] = 0
        near = shared >= similarity * (sizes[least:k] + sizes[k] - shared) - 1e-9
        partners = order[least:k][near]
        i = order[k]
        if in_low is not None:
            partners = partners[in_low[partners] != in_low[i]]
        total[i] += copies[partners].sum()
        total[partners] += copies[i]
        for j in partners.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                tree.append((i, j))
    ids = rows["first"].to_numpy()
    hit = np.flatnonzero(total)
    ends = np.array(tree, np.int64).reshape(-1, 2)
    return pd.DataFrame(
        {
            "first": np.concatenate([ids[hit], ids[ends[:, 0]]]),
            "other": pd.Series([None] * len(hit) + ids[ends[:, 1]].tolist(), dtype=object),
            "links": np.concatenate([total[hit], np.zeros(len(ends), np.int64)]),
        }
    )
