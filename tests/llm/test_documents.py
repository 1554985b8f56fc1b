"""Every operation on odd documents, against plain Python versions or its own laws."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import bpe, jaccard, jobs, mixing, neighbours, pii, quality, rules, sharding, tokens, toxicity

RANDOM = random.Random(3)
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE = prose(300)
# Invented texts: null, empty, blank, copies, near copies, very long, and without white space.
TEXTS = [
    None, "", " \n ", "one", "two words", "two words", BASE, BASE, BASE + " end", BASE.replace("\n", " ") + " other end",
    prose(40_000), "x" * 9000, "it's <|endoftext|> l'été 日本語 １２ \t\n\n  y", "same line\nsame line\n" * 9, prose(60), "$$$ ### " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "score", 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, ids double").repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i not in (13, 15))) for i in range(6, 16)], "doc_id long, label int")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.vocabulary())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(docs, tokenizer):
    for row in bpe.decode(bpe.encode(docs, jobs.vocabulary(), long_chars=500), jobs.vocabulary()).collect():
        assert row.ids == ids_of(tokenizer, TEXTS[row.doc_id])
        assert row.decoded == (TEXTS[row.doc_id] or "")


def test_texts_decoded_where_they_are_encoded_equal_decoding_later(docs):
    path = jobs.vocabulary()
    clashing = docs.withColumn("decoded", F.lit(1))
    at_once = bpe.encode(clashing, path, decoded="decoded", long_chars=500)
    later = bpe.decode(bpe.encode(clashing, path, long_chars=500), path)
    assert at_once.dtypes == later.select(at_once.columns).dtypes
    assert sorted(at_once.collect(), key=str) == sorted(later.select(at_once.columns).collect(), key=str)


def test_long_texts_are_exact_wherever_they_are_cut(spark, tokenizer):
    # Invented texts of words, white space, long runs of one letter and signs.
    parts = [" ", "  ", "\n", "\n\n", "word", "the", "x" * 700, "12", "'s", "!", "<|endoftext|>", "é", "日本語", "=", "\t", "  \n", " x", "."]
    source = random.Random(2)
    texts = ["a\n\n" + "x" * 900, "=" * 900 + "  ", *("".join(source.choices(parts, k=k)) for k in (50, 300, 2000) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, found int")
    for row in bpe.encode(docs, jobs.vocabulary(), long_chars=500).collect():
        assert row.ids == ids_of(tokenizer, texts[row.doc_id]) and (row.key, row.found) == ("k", 1)


def test_joining_encodings_of_any_cut_is_exact(tokenizer):
    import json

    from reviewlake.llm import pretokens

    spec = pretokens.load(jobs.vocabulary()).spec
    encode, token = bpe.bytes_encoder(spec), bpe.token_bytes(json.dumps(json.loads(spec)))
    for letters in ("a", "ab", "thein", "0123456789", "=-"):
        data = "".join(RANDOM.choice(letters) for _ in range(2000)).encode()
        cuts = [0, *sorted(RANDOM.sample(range(1, 2000), 9)), 2000]
        parts = [encode(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        assert bpe.join_tree(parts, encode, token) == encode(data)


def test_token_counts_keep_repeated_rows_apart(docs, tokenizer):
    found = tokens.count_tokens(docs.union(docs), jobs.vocabulary()).collect()
    wanted = [(i, len((t or "").encode()), len(ids_of(tokenizer, t))) for i, t in enumerate(TEXTS)] * 2
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_similar_documents_equal_brute_force(docs):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in TEXTS]
    near = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    found = {r.doc_id: r for r in jaccard.similarity_join(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(n) for i, n in enumerate(near)}
    assert {found[i].class_id for i in (6, 7, 8, 9)} == {6} and found[5].class_id == 4 and found[0].class_id == 0


def test_block_pairs_find_the_links_of_one_block(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard.similarity_join(docs).collect()))
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 1)
    assert sorted(map(tuple, jaccard.similarity_join(docs).collect())) == whole


def test_base_rules_equal_plain_python(docs):
    for row in rules.apply_rules(docs, docs.where("doc_id = 6")).collect():
        text = TEXTS[row.doc_id] or ""
        words = text.split()
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row.word_chars == sum(map(len, words)) and row.n_symbols == sum(c in rules.SYMBOLS for c in text)
        assert isinstance(row.kept, bool) and not (row.kept and row.base_failed)


def test_texts_unlike_few_trusted_ones_are_rejected(spark):
    # Invented texts: the odd ones share no word with the trusted ones.
    source = random.Random(5)
    texts = [" ".join(source.choice(WORDS) + ("" if i % 10 else "x") for _ in range(100)) for i in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rules.apply_rules(docs, docs.where("doc_id % 10 > 0 AND doc_id < 200")).collect()
    assert not any(r.base_failed for r in rows)
    assert all(r.kept == (r.doc_id % 10 > 0) for r in rows)


def test_all_trusted_documents_are_taken(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") < 25_000).cast("int").alias("quality"))
    assert rules.trusted_documents(docs, labels.union(labels)).count() == 25_000


def test_shards_are_gapless_and_near_equal(docs):
    rows = sharding.shard_by_size(docs.where("doc_id <> 10").union(docs.where("doc_id = 3")), 4).collect()
    assert len(rows) == len(TEXTS)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert all(abs(s - sum(sizes.values()) / 4) <= largest * 1.05 for s in sizes.values())


def test_classifiers_score_every_row(docs, labels):
    for classify in (quality.classify, toxicity.classify):
        for known in (labels, labels.limit(0)):
            rows = classify(docs, known).collect()
            assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
            assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).where("held_out").join(truth, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_rare_insults_are_learned_and_copies_count_once(spark):
    # Invented texts with made-up insults, each in one of a hundred toxic texts, and a harmless word in copies of one.
    source = random.Random(8)
    insults = ["".join(source.choice("pqvwxz") for _ in range(8)) for _ in range(100)]
    harmless = " ".join(source.choice(WORDS) for _ in range(100)) + " waterfall"

    def text(*more: str) -> str:
        return " ".join([*(source.choice(WORDS) for _ in range(20)), *more, source.choice(WORDS)])

    known = [(text(i), 1) for i in insults * 8] + [(f"{harmless} {i}", 1) for i in range(30)] + [(text(), 0) for _ in range(3200)]
    fresh = [(text(i), 1) for i in insults] + [(text("waterfall"), 0), (text(), 0)]
    rows = [(i, *row) for i, row in enumerate(known + fresh)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = {r.doc_id: r.predicted for r in toxicity.classify(docs, docs.where(F.col("doc_id") < len(known))).collect()}
    assert [found[i] for i, _, _ in rows[len(known) :]] == [label for _, label in fresh]


def test_rates_meet_the_targets(spark):
    rows = [(i, " ".join(RANDOM.choice(["aa", "ab"] if i % 4 else ["ba", "bb"]) for _ in range(50)), "ab"[i % 4 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    rated = mixing.mix_domains(docs.drop("label"), docs.select("doc_id", "label"), {"a": 0.5, "b": 0.5}).join(docs, "doc_id")
    totals = {r.label: r.n for r in rated.groupBy("label").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("n")).collect()}
    assert totals["a"] == pytest.approx(10_000, rel=0.01) and totals["b"] == pytest.approx(10_000, rel=0.01)


def test_pseudonyms_keep_form_and_links(spark):
    # Invented values of the forms that are replaced, and some that do not validate.
    texts = [
        "+1 (499) 555-6503", "129.38.82.176", "1984-02-29", "7536784127813050", "7536 7841 2781 3050",
        "999.1.1.1", "31.02.1999", "7536784127813051", "a.b@mail.example.com", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.pseudonymise(docs, "key").collect()}
    for i, text in enumerate(texts):
        other = found[i].text
        assert other == found[i + len(texts)].text
        assert (other != text) == (i in (0, 1, 2, 3, 4, 8)) == bool(found[i].n_replaced)
        if i < 5:
            assert [c if not c.isdigit() else "0" for c in other if i != 1 or not c.isdigit()] == [
                c if not c.isdigit() else "0" for c in text if i != 1 or not c.isdigit()
            ]
    assert found[3].text == found[4].text.replace(" ", "")
    days = spark.range(71_589).select(pii.permute(F.col("id"), F.lit(147), F.lit(487), "k").alias("d"))
    assert days.distinct().count() == 71_589


def test_other_columns_stay_and_long_tokens_are_replaced_whole(spark):
    # Invented tokens.
    docs = spark.createDataFrame([(1, "key " + "0a" * 80, "f", 2), (2, "key " + "0a" * 16, "f", 2)], "doc_id long, text string, found string, swapped int")
    first, second = pii.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert (first.found, first.swapped, first.n_replaced) == ("f", 2, 1)
    assert len(first.text) == 164 and not any(first.text[i : i + 32] in docs.first().text for i in range(4, 130))
    assert len(second.text) == 36 and second.n_replaced == 1


def test_usual_forms_of_phone_numbers_and_dates_are_replaced(spark):
    # Invented numbers and dates.
    forms = [
        "+15551234567", "5551234567", "555-1234567", "+49 30 12345678", "+49 (0)30 1234567", "+33 1 23 45 67 89", "+34 612 345 678",
        "030 12345678", "0171/1234567", "(089) 123 45 67", "01 23 45 67 89", "01.23.45.67.89", "612 345 678", "612 34 56 78", "91 234 56 78",
        "12/31/1999", "31/12/1999",
    ]
    others = ["13/32/1999", "1700000000", "0.1234567890", "12345678901", "1 000 000", "+5", "2024"]
    docs = spark.createDataFrame([(i, f"call {t}, or") for i, t in enumerate(forms + others)], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.pseudonymise(docs, "key").collect()}
    for i, form in enumerate(forms + others):
        text = found[i].text.removeprefix("call ").removesuffix(", or")
        assert (form, found[i].n_replaced, text != form) == (form, int(i < len(forms)), i < len(forms))
        assert [c for c in text if not c.isdigit()] == [c for c in form if not c.isdigit()] and len(text) == len(form)
    month, day, _ = found[forms.index("12/31/1999")].text.removeprefix("call ").split("/")
    assert int(month) <= 12 < int(day)


def test_neighbours_reach_recall_and_ignore_unusable_vectors(spark):
    import numpy as np

    points = np.random.default_rng(1).normal(size=(1500, 16)).astype("float32")
    points[500:900] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[i] @ unit[q]) < 1e-9 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best))
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 50))
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_empty_tables_give_empty_results(docs, labels):
    none = docs.limit(0)
    path = jobs.vocabulary()
    for result in (
        tokens.count_tokens(none, path), bpe.decode(bpe.encode(none, path), path), jaccard.similarity_join(none),
        rules.apply_rules(none, none), sharding.shard_by_size(none, 3), quality.classify(none, labels),
        toxicity.classify(none, labels), pii.pseudonymise(none, "k"),
        mixing.mix_domains(none, labels.withColumn("label", F.lit("a")), {"a": 1.0}),
    ):
        assert result.count() == 0
