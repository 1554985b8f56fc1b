"""Sharding, mixing, likelihood ratios and the jobs' own columns against plain Python versions."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from reviewlake.llm import jobs, mixing, rules, sharding


def plain_shards(texts: dict, shards: int) -> dict:
    """doc_id -> (shard, slot) by one running sum over all documents."""
    def place(item):
        digest = xxhash.xxh64((item[1] or "").encode(), seed=42).intdigest()
        return digest - (digest >> 63 << 64), item[0]

    order = sorted(texts.items(), key=place)
    sizes = [len((t or "").encode()) + 16 for _, t in order]
    share = sum(sizes) / shards
    starts = [sum(sizes[:i]) for i in range(len(sizes))]

    def cut(k: int) -> int:
        off = [abs(s - k * share) for s in starts]
        between = [i for i in range(1, len(order)) if (order[i][1] or "") != (order[i - 1][1] or "") and off[i] <= 0.02 * share]
        return min(between or range(len(order)), key=lambda i: (off[i], i))

    bounds = [0, *(cut(k) for k in range(1, shards)), len(order)]
    return {order[i][0]: (k, i - bounds[k]) for k in range(shards) for i in range(bounds[k], bounds[k + 1])}


def test_shards_equal_one_running_sum(spark):
    # Invented texts: of any length, a third of them in groups of copies.
    source = random.Random(4)
    texts = {i: "ä" * source.randrange(200) + str(i if i % 3 else i % 5) for i in range(900)} | {900: None, 901: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    dealt = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_by_size(docs, 7).collect()}
    assert dealt == plain_shards(texts, 7)


@pytest.mark.parametrize("most", [1.2, 4.0])
def test_rates_are_as_good_as_a_dense_solution(spark, most):
    # Invented texts in two vocabularies that overlap; with rates up to 1.2 the targets are out of reach.
    source = random.Random(6)
    rows = []
    for i in range(300):
        label = "b" if i % 5 == 0 else "a"
        words = [source.choice(["same", "also", f"{label}{source.randrange(9)}"]) for _ in range(source.randrange(5, 60))]
        rows.append((i, " ".join(words), label))
    docs = spark.createDataFrame([*rows, (300, None, "a"), (301, "", "b")], "doc_id long, text string, label string")
    rated = mixing.mix_domains(docs.drop("label"), docs.select("doc_id", "label"), {"a": 0.4, "b": 0.6}, most_rate=most).collect()
    assert len(rated) == 302
    tokens = np.array([[r.n_tokens * r.posterior[d] for d in "ab"] for r in rated])
    goal = tokens.sum() * np.array([0.4, 0.6])

    def error(rates):
        return float((((rates @ tokens) - goal) ** 2 / goal).sum())

    dense = np.ones(len(tokens))
    pace = 0.5 / np.linalg.norm(tokens / np.sqrt(goal), 2) ** 2
    for _ in range(20_000):
        dense = np.clip(dense - pace * 2 * tokens @ ((dense @ tokens - goal) / goal), 0, most)
    assert error(np.array([r.rate for r in rated])) <= 1.01 * error(dense) + 1e-5 * goal.sum()
    assert all(0 <= r.rate <= most and abs(r.copies - r.rate) < 1 for r in rated)


def test_log_ratios_equal_counts_in_dictionaries(spark):
    source = random.Random(2)
    texts = [" ".join(source.choice(["ann", "bob", "cat", "dog"][i % 2 :]) for _ in range(30)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def grams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    corpus = Counter(g for t in texts for g in grams(t))
    trusted = Counter(g for t in texts[::2] for g in grams(t))
    n = rules.BUCKETS
    shares = {g: (corpus[g] + 1) / (corpus.total() + n) for g in corpus}
    ratio = {g: math.log((trusted[g] + 5 * n * s) / (trusted.total() + 5 * n) / s) for g, s in shares.items()}
    for row in rules.apply_rules(docs, docs.where("doc_id % 2 = 0")).collect():
        expected = [ratio[g] for g in grams(texts[row.doc_id])]
        assert row.log_ratio == pytest.approx(sum(expected) / len(expected), abs=1e-6)


def test_jobs_describe_every_document(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = {0: None, 1: "", 2: "short text", 3: "A long text, so to say. " * 200, 4: "short text"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, 1 - i % 2) for i in range(4)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    library = Tokenizer.from_file(jobs.vocabulary())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder = str(tmp_path)
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.token_counts(spark, folder).collect()} == {
        i: (len(t or ""), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()
    }
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.encoded_documents(spark, folder).collect()} == {
        i: (len(ids[i]), sha256(",".join(map(str, ids[i]))), sha256(t or "")) for i, t in texts.items()
    }
    shards = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.text_crc32, r.law, r.grown_shard) for r in shards} == {
        i: (zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts.items()
    }
    for job, bar in ((jobs.quality_scores, 0.3), (jobs.toxicity_scores, 0.5)):
        rows = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
        assert all(r.predicted == int(r.score >= bar) for r in rows)
