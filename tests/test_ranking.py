"""The distributed ranking helpers against sorting on one machine."""

import random

import pytest

from reviewlake.operators.ranking import dense_ids, running_max_before


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_number_keys_in_code_point_order(spark, partitions):
    # Made-up keys: case, blanks, accents and astral characters change the order.
    rng = random.Random(partitions)
    base = ["B0X", "B0X ", "b0x", "0042", "042", "B10", "B2", "é", "z", "\U0001F600", "Ω", ""]
    keys = base + [f"K{rng.randrange(10**6):06d}" for _ in range(300)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(k, len(k)) for k in shuffled], "asin string, extra int")
    got = {r["asin"]: (r["game_id"], r["extra"]) for r in dense_ids(df, "asin", "game_id", partitions).collect()}
    expected_order = sorted(keys, key=lambda k: [ord(c) for c in k])
    assert got == {k: (i + 1, len(k)) for i, k in enumerate(expected_order)}


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_max_before_matches_a_scan(spark, partitions):
    rng = random.Random(partitions)
    ids = rng.sample(range(10**6), 500)
    rows = [(i, rng.randrange(10**9)) for i in ids]
    df = spark.createDataFrame(rows, "change_id long, t long")
    got = {r["change_id"]: r["prior"] for r in running_max_before(df, "change_id", "t", "prior", partitions).collect()}
    best = None
    for change_id, t in sorted(rows):
        assert got[change_id] == best
        best = t if best is None else max(best, t)


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_previous_row_with_a_hot_key(spark, partitions):
    from pyspark.sql import functions as F

    from reviewlake.operators.ranking import previous_row

    rng = random.Random(partitions)
    # Made-up rows: one key holds most of them, so it spans many partitions.
    rows = [("hot", t, rng.randrange(100)) for t in rng.sample(range(10**6), 600)]
    rows += [(f"k{i % 7}", t, rng.randrange(100)) for i, t in enumerate(rng.sample(range(10**6), 80))]
    df = spark.createDataFrame(rows, "key string, t long, v long")
    got = {
        (r["key"], r["t"]): r["prev"]
        for r in previous_row(df, "key", "t", F.struct("t", "v"), "prev", partitions).collect()
    }
    last = {}
    for key, t, v in sorted(rows):
        expected = last.get(key)
        actual = got[(key, t)]
        assert (actual is None and expected is None) or (actual["t"], actual["v"]) == expected
        last[key] = (t, v)
