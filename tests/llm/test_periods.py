"""Runs of repeated words against a plain search, on invented texts."""

import hashlib
import random

from reviewlake.llm import periods

RANDOM = random.Random(5)


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def invented(letters: int) -> str:
    words = [RANDOM.choice("abcdefghijklmnopqrstuvwxyz"[:letters]) for _ in range(RANDOM.randrange(90))]
    if words and RANDOM.random() < 0.5:
        a, p = RANDOM.randrange(len(words)), RANDOM.randint(1, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return " ".join(words)


TEXTS = [
    None, "", " \n\t", "one", "ha ha ha ha ha", "ha ha ha ha ha ha", "\nha  ha\tha ha ha\nha end ", "été 日本 " * 4 + "été",
    "a b a b a b a c", "x " * 30_000, "line of words\n" * 40 + "and more", *(invented(k) for k in (1, 2, 3, 20) for _ in range(60)),
]


def test_runs_and_what_is_left_equal_a_plain_search(spark):
    rows = [(i, t, "other", 1.5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, l double").repartition(3)
    found = periods.find_runs(docs.union(docs.where("doc_id = 5")))
    assert found.columns == ["doc_id", "text", "l", "runs", "collapsed"]
    got = found.collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(TEXTS)), 5])
    for row in got:
        words = (TEXTS[row.doc_id] or "").split()
        wanted = runs_by_search(words) if len(words) < 9000 else [(0, 30_000, 1)]
        repeated = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == wanted
        assert row.text == TEXTS[row.doc_id] and row.l == 1.5
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d d d d d d d d"), (2, "none"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periods.summarise(periods.find_runs(docs)).collect()}
    digest = hashlib.sha256(b"0,6,1\n6,8,2\n14,8,1\n").hexdigest()
    left = hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(found[1]) == (1, 3, 6, 8, 2, 4000, digest, left)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[2]) == (2, 0, None, None, None, None, nothing, hashlib.sha256(b"none").hexdigest())
    assert tuple(found[3]) == (3, 0, None, None, None, None, nothing, nothing)


def test_a_text_column_may_be_replaced_and_a_table_may_be_empty(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b")], "doc_id long, collapsed string")
    assert periods.find_runs(docs, "collapsed").first().collapsed == "a b"
    assert periods.summarise(periods.find_runs(docs.limit(0), "collapsed")).count() == 0
