"""A toxicity classifier taught by many weak voters.

1. Words and word beginnings that stand out in texts labelled toxic, by more than
   chance explains, make up a lexicon; a rare insult enters it as soon as enough
   texts are labelled.  (Beginnings catch the forms of an inflected insult.)
2. The lexicon is dealt to voters by kind and by chance, next to a voter with a
   fixed list of English insults.  More voters look for patterns around its words:
   someone is addressed, shouted at, insulted more than once, or an exclamation
   follows.  Each votes on every document of the corpus.
3. A label model explains how often each combination of votes occurs: a hidden
   true label, and for each voter how often it fires on either.  Voters that
   agree more than the hidden label explains are correlated and count for less.
4. A linear classifier over the lexicon learns the model's posterior labels
   and scores every document.

Texts are read where they are.  Only those labelled toxic, and what other texts
have of the lexicon, are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import labelled
from reviewlake.llm.text import TextBlock, find_words, mix, ngram_hashes, prefix_hashes, text_blocks
from reviewlake.sources import scratch

# English insults known beforehand.
INSULTS = ("clown disgusting dumb idiot imbecile loser moron pathetic scum stupid trash worthless").split()
# Words of English, German, French and Spanish that address someone.
ADDRESSES = ("you your yours du dich dir dein deine ihr euch tu toi ton vous votre tú ti vosotros usted ustedes").split()
BEGINNINGS = (4, 5, 6)
# So many lexicon entries, at most, are expected to be there by chance.
CHANCE_ENTRIES = 0.1
# A lexicon entry is so many times likelier in toxic texts.
LEAST_LIFT = 50.0
PARTS = 3
LEXICON_VOTERS = 4 * PARTS + 1
PATTERN_VOTERS = 4
# How many words apart an address, or another insult, may be.
ADDRESS_REACH = 2
INSULT_REACH = 50
# Words before or after a feature that tell whether two texts are copies there.
CONTEXT = 3
# Texts with lexicon entries that the linear classifier is fitted on, at most.
LESSONS = 20_000
# Marks that keep features without a chance from being counted.
FEATURE_BITS = 1 << 24
_COUNTED_AT_ONCE = 1 << 22


def occurrences(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word and word beginning: (index of the word, feature); and the words with each text's bounds among them."""
    starts, words, bounds = find_words(block, fold_case=True, split_signs=True)
    at, found = [np.arange(len(words))], [words << np.uint64(2)]
    for kind, length in enumerate(BEGINNINGS, 1):
        index, beginnings = prefix_hashes(block, starts, length)
        at.append(index)
        found.append(beginnings << np.uint64(2) | np.uint64(kind))  # the low bits tell the kind
    return np.concatenate(at), np.concatenate(found), words, bounds


def _first_in_text(text: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Indices of the first occurrence of each feature in each text."""
    return np.unique(mix(feature + mix(text.astype(np.uint64))), return_index=True)[1]


def _hashes(words: list[str]) -> np.ndarray:
    block = next(text_blocks(pa.array([" ".join(words)])))
    return find_words(block, fold_case=True)[1]


def _insults() -> np.ndarray:
    return _hashes(INSULTS) << np.uint64(2)


def text_counts(texts: DataFrame, name: str, chosen: np.ndarray | None = None) -> DataFrame:
    """(feature, ``name``): in how many of ``texts`` (text) each feature is, counted once per task.

    With ``chosen``, a table of marks, features without one are left out.
    """

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                at, feature, _, bounds = occurrences(block)
                text = np.searchsorted(bounds, at, "right") - 1
                if chosen is not None:
                    kept = _marked(chosen, feature)
                    text, feature = text[kept], feature[kept]
                parts.append(np.unique(feature[_first_in_text(text, feature)], return_counts=True))
                held += len(parts[-1][0])
                if held > _COUNTED_AT_ONCE:
                    parts = [added(parts)]
                    held = 0
        keys, counts = added(parts)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["feature", "n"])

    return texts.select("text").mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias(name))


def _marks(features: DataFrame) -> np.ndarray:
    """A bit for every hashed feature, in a table of fixed size."""
    mark = F.col("feature").bitwiseAND(FEATURE_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    rows = features.groupBy(F.shiftright(mark, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FEATURE_BITS >> 6, np.int64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _marked(table: np.ndarray, feature: np.ndarray) -> np.ndarray:
    mark = feature & np.uint64(FEATURE_BITS - 1)
    return (table[(mark >> np.uint64(6)).astype(np.int64)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def contexts(texts: DataFrame, chosen: np.ndarray) -> DataFrame:
    """(feature, before, after): hashes of the words around the first place of each chosen feature in each text.

    Copies of a text have the same words on at least one side.  Where a text ends
    too early, the other side counts for both, and the whole text if it is brief.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                at, feature, words, bounds = occurrences(block)
                kept = np.isin(feature, chosen)
                at, feature = at[kept], feature[kept]
                text = np.searchsorted(bounds, at, "right") - 1
                first = _first_in_text(text, feature)
                at, feature, text = at[first], feature[first], text[first]
                grams, edges = ngram_hashes(words, np.array([0, len(words)]), CONTEXT)
                whole = np.add.reduceat(np.append(words, np.uint64(0)), bounds[:-1])[text]
                early, late = at - CONTEXT < bounds[text], at + CONTEXT >= bounds[text + 1]
                none = np.zeros(1, np.uint64)
                before = np.append(grams, none)[np.where(early, -1, at - CONTEXT)]
                after = np.append(grams, none)[np.where(late, -1, at + 1)]
                before, after = np.where(early, np.where(late, whole, after), before), np.where(late, np.where(early, whole, before), after)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (feature, before, after)], ["feature", "before", "after"]
                )

    return texts.select("text").mapInArrow(around, "feature long, before long, after long")


def build_lexicon(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sorted features that stand out in the toxic texts of ``docs`` (id, text) by ``labels`` (doc_id, label).

    A feature is let in if its texts are toxic more often than chance explains, given
    how many features toxic texts have (by Chernoff's bound on the binomial tail,
    against the toxic share of all labelled rows), and much more often than others.
    Toxic texts that are copies around the feature count once.

    Features of toxic texts are counted first.  Those that would fail even if no clean
    text had them are dropped, and only the rest is counted in clean texts.  What
    remains is as large as the vocabulary of insults, not as the texts.
    """
    totals = labels.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return np.sort(_insults())
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic, clean = F.col("toxic"), F.col("clean")
    surprise = toxic * F.ln(toxic / (toxic + clean) / share) + F.when(
        clean > 0, clean * F.ln(clean / (toxic + clean) / (1 - share))
    ).otherwise(0)
    lift = (toxic / totals["toxic"]) / ((clean + 0.5) / totals["clean"])

    harmful = scratch.written(labelled.members(docs, labels.where("label = 1"), "id"), "toxic-texts")
    counted = scratch.written(text_counts(harmful, "toxic"), "toxic-features")
    least = float(np.log(max(counted.count(), 1) / CHANCE_ENTRIES))
    stands_out = (lift >= LEAST_LIFT) & (surprise >= least)
    possible = counted.where(toxic * -np.log(share) >= least)
    harmless = labelled.members(docs, labels.where("label <> 1"), "id")
    in_clean = text_counts(harmless, "clean", _marks(possible))
    both = possible.join(in_clean, "feature", "left").select("feature", "toxic", F.coalesce("clean", F.lit(0)).alias("clean"))
    likely = scratch.written(both.where(stands_out), "likely-features")

    seen = contexts(harmful, likely.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    apart = [seen.groupBy("feature", side).count().groupBy("feature").agg(F.count(F.lit(1)).alias(side)) for side in ("before", "after")]
    once = likely.drop("toxic").join(apart[0], "feature").join(apart[1], "feature").withColumn("toxic", F.least("before", "after"))
    chosen = once.where(stands_out).select("feature").toArrow()
    return np.unique(np.concatenate([chosen["feature"].to_numpy().view(np.uint64), _insults()]))


def voters(lexicon: np.ndarray) -> np.ndarray:
    """The voter of each lexicon entry: one per kind of feature and part, the last for the known insults."""
    kind = (lexicon & np.uint64(3)).astype(np.int64)
    part = (mix(lexicon >> np.uint64(2)) % np.uint64(PARTS)).astype(np.int64)
    return np.where(np.isin(lexicon, _insults()), LEXICON_VOTERS - 1, kind * PARTS + part)


def cast_votes(block: TextBlock, lexicon: np.ndarray, voter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The votes on each text as bits of a number; and its lexicon entries as (text, entry), each once and sorted."""
    at, feature, words, bounds = occurrences(block)
    entry = np.minimum(np.searchsorted(lexicon, feature), len(lexicon) - 1)
    hit = lexicon[entry] == feature
    at, entry = at[hit], entry[hit]
    text = np.searchsorted(bounds, at, "right") - 1
    votes = np.zeros(block.rows, np.int64)
    np.bitwise_or.at(votes, text, np.left_shift(1, voter[entry]))

    insulting = np.unique(at)
    owner = np.searchsorted(bounds, insulting, "right") - 1
    starts = find_words(block, fold_case=True, split_signs=True)[0][insulting]
    following = np.minimum(insulting + 1, len(words) - 1)
    addressed = np.zeros(len(insulting), bool)
    for step in (*range(-ADDRESS_REACH, 0), *range(1, ADDRESS_REACH + 1)):
        near = insulting + step
        inside = (near >= bounds[owner]) & (near < bounds[owner + 1])
        addressed |= inside & np.isin(words[np.where(inside, near, 0)], _ADDRESSED)
    capital = (block.data >= ord("A")) & (block.data <= ord("Z"))
    shouted = capital[starts] & np.append(capital, False)[starts + 1]
    again = np.zeros(len(insulting), bool)
    again[1:] = (owner[1:] == owner[:-1]) & (insulting[1:] - insulting[:-1] <= INSULT_REACH)
    exclaimed = (following < bounds[owner + 1]) & (following > insulting) & np.isin(words[following], _EXCLAIMED)
    for number, pattern in enumerate((addressed, shouted, again, exclaimed)):
        np.bitwise_or.at(votes, owner[pattern], 1 << (LEXICON_VOTERS + number))

    pairs = np.unique(np.stack([text, entry]), axis=1)
    return votes, pairs[0], pairs[1]


_ADDRESSED = _hashes(ADDRESSES)
_EXCLAIMED = _hashes(["!" * n for n in range(1, 9)])


def fit_label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior probability of the toxic label for each combination of votes.

    ``votes`` has a row per combination (1: the voter fires), ``counts`` how many
    documents cast it.  A voter that does not fire abstains, since most insults
    are in one lexicon part only; that none fires is evidence of its own.  The
    rates at which voters fire given either label are fitted by expectation
    maximisation, and no voter counts as less telling than the lexicon's entries
    have to be.  When several fire, each one's evidence is divided by one plus
    its correlations with the others beyond what the labels explain.
    """
    signs = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    share = counts / counts.sum()
    posterior = np.where(votes.any(axis=1), 0.9, 0.01)
    related = np.zeros((signs.shape[1],) * 2)
    for step in range(steps):
        toxic = np.clip(share @ posterior, 1e-6, 0.5)
        fires = np.clip((share * posterior) @ signs / toxic, 1e-4, 1 - 1e-4)
        misfires = np.clip((share * (1 - posterior)) @ signs / (1 - toxic), 1e-6, 1 - 1e-4)
        misfires[:-1] = np.minimum(misfires[:-1], fires[:-1] / LEAST_LIFT)
        if step == steps // 2:
            rest = signs - np.outer(posterior, fires) - np.outer(1 - posterior, misfires)
            spread = (rest * share[:, None]).T @ rest
            scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
            related = np.clip(spread / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(related, 0)
        evidence = signs * np.log(fires / misfires) / (1 + signs @ related)
        logit = evidence.sum(axis=1) + np.log(toxic / (1 - toxic))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(
    doc: np.ndarray, entry: np.ndarray, target: np.ndarray, times: np.ndarray, size: int, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression on which lexicon entries a text has, towards soft labels; text ``i`` counts ``times[i]`` times.

    Weights start from the evidence that every lexicon entry has to give, and keep to
    it where no text says otherwise.
    """
    usual = np.log(LEAST_LIFT)
    weights, bias = np.full(size, usual), 0.0
    fast, fast_bias = np.zeros(size), 0.0
    seen = np.maximum(np.bincount(entry, times[doc], size), 1)
    for _ in range(steps):
        logit = np.bincount(doc, weights[entry], len(target)) + bias
        error = times * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target)
        fast = 0.9 * fast - 0.3 * (np.bincount(entry, error[doc], size) / seen + 1e-3 * (weights - usual))
        fast_bias = 0.9 * fast_bias - 0.3 * error.sum() / times.sum()
        weights, bias = weights + fast, bias + fast_bias
    return weights, float(bias)


def classify(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score the toxicity of every whole text of ``docs``.

    The lexicon is built from all of ``labels`` (doc_id, label: 1 toxic, 0 not);
    the voters are weighed on all documents.  The linear classifier is fitted on the
    texts without lexicon entries, as one, and at most ``LESSONS`` of those with some,
    picked by a hash of the id.  Returns one row per input row: the id column, score
    (0 to 1, higher: likelier toxic) and predicted (1 if score >= ``threshold``).  A
    null or empty text is scored as a text without insults.  Without labels only the
    known insults vote.  Other columns are not looked at.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = own.schema["id"].dataType.simpleString()
    given = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("long").alias("label"))
    lexicon = build_lexicon(own, given)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, voters(lexicon)))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                votes, doc, entry = cast_votes(block, *shared.value)
                edges = np.searchsorted(doc, np.arange(block.rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(entry, pa.int64()))
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(votes), lists], ["id", "votes", "entries"])

    # From here on texts are known by their few lexicon entries.
    ballots = scratch.written(own.mapInArrow(voted, f"id {id_type}, votes long, entries array<long>"), "votes")
    patterns = ballots.groupBy("votes").count().orderBy("votes").toArrow()
    cast, counts = patterns["votes"].to_numpy(), patterns["count"].to_numpy()
    votes = (cast[:, None] >> np.arange(LEXICON_VOTERS + PATTERN_VOTERS) & 1).astype(float)
    posterior = fit_label_model(votes, counts) if len(cast) else np.zeros(0)

    weights, bias = np.full(len(lexicon), np.log(LEAST_LIFT)), -3.0
    if counts.sum():
        telling = ballots.where("votes <> 0")
        lessons = telling.orderBy(F.xxhash64("id"), "id", "votes", "entries").limit(LESSONS).select("votes", "entries").toArrow()
        entries = lessons["entries"].combine_chunks() if len(lessons) else pa.array([], pa.list_(pa.int64()))
        silent = counts[cast == 0].sum()
        # The last lesson stands for all texts without entries, in proportion.
        times = np.append(np.ones(len(lessons)), silent * len(lessons) / max(counts.sum() - silent, 1) if len(lessons) else 1.0)
        target = np.append(posterior[np.searchsorted(cast, lessons["votes"].to_numpy())], posterior[cast == 0].sum())
        doc = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
        weights, bias = fit_linear(doc, entries.flatten().to_numpy(), target, np.maximum(times, 1e-9), len(lexicon))
    weighed = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            logit = np.bincount(doc, weighed.value[lists.flatten().to_numpy()], len(lists)) + bias
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["id", "score"])

    rows = ballots.select("id", "entries").mapInArrow(scored, f"id {id_type}, score double")
    return rows.select(F.col("id").alias(doc_id), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
