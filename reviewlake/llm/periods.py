"""Finding stretches of text that repeat themselves: "ha ha ha ha", a line pasted forty times.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are identical) that goes on for at least ``LEAST_TIMES`` periods and that no
neighbouring word extends.  All runs of a text come out of one pass over its
suffixes (the texts as read from each word on):

1. suffixes that start with the same five words are put in dictionary order by
   doubling the compared length; neighbours in that order share their longest
   common prefixes (LCP);
2. neighbours are united by falling LCP, each class holding its positions in
   order.  Two positions that become adjacent when their classes unite share
   exactly that many words.  If they are no further apart, the stretch from the first
   one on repeats itself with their distance as its smallest period.

Ordinary prose hardly repeats five words, so most texts end after the first step.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.llm.text import _IS_SEPARATOR, TextBlock, find_words, mix, ngram_hashes, text_blocks

LEAST_WORDS = 6
LEAST_TIMES = 4
# A run of LEAST_WORDS words with period 1 starts at two suffixes that share so many.
_SHARED = LEAST_WORDS - 1

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_neighbours(grams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes in dictionary order, as two positions and how many symbols they share (at least one).

    ``grams`` are the symbols of all texts, which no two texts share; ``ends[i]`` is
    where the text of position ``i`` ends.
    """
    _, rank, sizes = np.unique(grams, return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(sizes[rank] > 1)
    # A class is numbered by its place in the order, so refining it keeps all others' numbers.
    rank = (np.cumsum(sizes) - sizes)[rank]
    first_class, every = rank, open_
    levels, reach = [], 1
    while len(open_):
        levels.append((open_, rank[open_]))
        beyond = open_ + reach
        inside = beyond < ends[open_]
        following = np.where(inside, rank[np.where(inside, beyond, 0)], -1)
        order = np.lexsort((following, rank[open_]))
        place, at = open_[order], np.arange(len(order))
        old, new = rank[place], following[order]
        starts_old = np.append(True, old[1:] != old[:-1])
        starts_new = starts_old | np.append(True, new[1:] != new[:-1])
        from_old = np.maximum.accumulate(np.where(starts_old, at, 0))
        from_new = np.maximum.accumulate(np.where(starts_new, at, 0))
        rank = rank.copy()
        rank[place] = old + from_new - from_old
        alone = starts_new & np.append(starts_new[1:], True)
        open_ = np.sort(place[~alone])
        reach *= 2
    ordered = every[np.argsort(rank[every])]
    together = first_class[ordered[1:]] == first_class[ordered[:-1]]
    a, b = ordered[:-1][together], ordered[1:][together]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        places, classes = levels[level]

        def class_of(position: np.ndarray, missing: int) -> np.ndarray:
            at = np.minimum(np.searchsorted(places, position), len(places) - 1)
            return np.where(places[at] == position, classes[at], missing)

        shared += np.where(class_of(a + shared, -1) == class_of(b + shared, -2), 1 << level, 0)
    return a, b, shared


def unite(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """Unite the pairs by falling ``shared``; (first, distance, shared) of positions that become
    adjacent with at most ``shared / (LEAST_TIMES - 1)`` between them."""
    order = np.argsort(-shared, kind="stable")
    nodes = np.unique(np.concatenate([a, b])).tolist()
    owner = dict(zip(nodes, nodes, strict=True))
    members = {x: [x] for x in nodes}
    seeds = []
    for x, y, common in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist(), strict=True):
        large, small = owner[x], owner[y]
        if len(members[large]) < len(members[small]):
            large, small = small, large
        held, coming = members[large], members.pop(small)
        if len(coming) > 16:
            held += coming
            held.sort()
        else:
            for position in coming:
                insort(held, position)
        widest = common // (LEAST_TIMES - 1)
        for position in coming:
            at = bisect_left(held, position)
            if at and position - held[at - 1] <= widest and owner[held[at - 1]] == large:
                seeds.append((held[at - 1], position - held[at - 1], common))
            if at + 1 < len(held) and held[at + 1] - position <= widest and owner[held[at + 1]] == large:
                seeds.append((position, held[at + 1] - position, common))
        for position in coming:
            owner[position] = large
    return seeds


def runs_of(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs as rows (text, start, length, period), sorted; starts count from the text's first word."""
    grams, edges = ngram_hashes(words, bounds, _SHARED)
    counts = np.diff(edges)
    text = np.repeat(np.arange(len(counts)), counts)
    a, b, shared = suffix_neighbours(mix(grams + mix(text.astype(np.uint64))), np.repeat(edges[1:], counts))
    seeds = np.array(unite(a, b, shared + _SHARED - 1), np.int64).reshape(-1, 3)
    first, period, shared = seeds.T
    start = first - edges[text[first]]
    place = bounds[text[first]] + start
    # The stretch may begin earlier, and is then found from there.
    whole = (start == 0) | (words[place - 1] != words[place - 1 + period])
    found = np.column_stack([text[first], start, period + shared, period])[whole & (period + shared >= LEAST_WORDS)]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(block: TextBlock, places: np.ndarray, bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The words of each text but those that a run repeats, with one blank between them."""
    data, n = block.data, len(places)
    repeats = np.zeros(n + 1, np.int64)
    np.add.at(repeats, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.subtract.at(repeats, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], 1)
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
    # Where words end: at a separator, or with their text.
    inside = np.append(~_IS_SEPARATOR[data], False)
    last = inside[:-1] & ~inside[1:]
    filled = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    last[filled] = inside[filled]
    ends = np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, kept, "right") - 1
    # A kept word takes the separator after it along, unless no other follows.
    more = np.append(text[1:] == text[:-1], False)[: len(kept)]
    taken = np.zeros(len(data) + 1, np.int64)
    taken[places[kept]] += 1
    np.subtract.at(taken, ends[kept] + more, 1)
    chosen = np.cumsum(taken[:-1]) > 0
    out = np.where(_IS_SEPARATOR[data], np.uint8(32), data)[chosen]
    offsets = np.append(0, np.cumsum(chosen))[block.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(out))


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Find all runs of every whole text.

    Adds ``runs``, an array of (start, length, period) counted in words from 0 and
    sorted by start, then period, and ``collapsed``, the text with one period left
    of each run and one blank between words.  Words are separated by blanks, tabs
    and line ends.  A null, empty or blank text has no runs and collapses to an
    empty text.  All rows and columns are kept, repeated rows too; existing columns
    of the names added are replaced.
    """
    rest = [c for c in docs.columns if c.lower() not in {runs.lower(), collapsed.lower()}]
    place = [c.lower() for c in docs.columns].index(text.lower())
    # The text comes first, and by itself, so it may be named like a column added.
    own = docs.select(F.col(f"`{docs.columns[place]}`"), *(F.col(f"`{c}`") for c in rest))
    made = StructType.fromDDL(f"`{runs}` {RUNS}, `{collapsed}` string")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                places, words, bounds = find_words(block)
                rows = runs_of(words, bounds)
                parts = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                offsets = np.searchsorted(rows[:, 0], np.arange(block.rows + 1))
                new = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), collapse(block, places, bounds, rows)]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *new], [*part.schema.names[1:], runs, collapsed])

    return own.mapInArrow(found, StructType([*own.schema.fields[1:], *made.fields]))


def summarise(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per row of :func:`find_runs`: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of the same length the first counts as longest, of those the one with
    the smaller period.  ``exponent_milli`` is how many periods it goes on, in
    thousandths, rounded down.
    """
    first = F.expr("array_sort(transform(runs, r -> struct(-r.length AS l, r.start AS s, r.period AS p)))[0]")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(doc_id, "runs", "collapsed", F.when(F.size("runs") > 0, first).alias("longest")).select(
        doc_id,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.s").alias("start"),
        (-F.col("longest.l")).alias("length"),
        F.col("longest.p").alias("period"),
        F.expr("-longest.l * 1000 div longest.p").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
