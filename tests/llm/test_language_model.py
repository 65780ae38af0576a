import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import index_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import queries, trigram_shards
from tillbook.llm.elias_fano import EliasFano
from tillbook.llm.language_model import (
    ModelSettings,
    load_model,
    score_documents,
    train_and_score,
    train_model,
)
from tillbook.llm.parcels import ShardRouter

BEGIN, END, UNSEEN = 1, 2, 3
METRIC_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def quantised(probability: float) -> float:
    return 2 ** -((round(math.sqrt(-math.log2(probability)) * 36) / 36) ** 2)


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram language model."""

    def __init__(self, texts: list, rounded=quantised):
        self.rounded = rounded
        self.counts = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.total = self.counts.total() + 0.1 * (len(self.counts) + 1)
        self.followers = defaultdict(Counter)
        for text in texts:
            for prev2, prev1, word in self.trigrams(text):
                self.followers[prev2, prev1][word] += 1
                self.followers[prev1][word] += 1
        self.totals = {
            context: next_counts.total()
            for context, next_counts in self.followers.items()
        }

    def unigram(self, word) -> float:
        return (self.counts[word] + 0.1) / self.total

    def trigrams(self, text):
        words = split_lowercase_words(text)
        return zip([BEGIN, BEGIN, *words], [BEGIN, *words], [*words, END])

    def probability(self, prev2, prev1, word) -> float:
        result = self.unigram(word)
        for context in (prev1, (prev2, prev1)):
            if next_counts := self.followers.get(context):
                result *= self.rounded(0.9 * len(next_counts) / self.totals[context])
                if word in next_counts:
                    result += self.rounded(
                        (next_counts[word] - 0.9) / self.totals[context]
                    )
        return result

    def figures(self, text) -> tuple:
        tokens = [*split_lowercase_words(text), END]
        base_score = sum(math.log10(self.unigram(token)) for token in tokens)
        ratios = (
            self.probability(*trigram) / self.unigram(trigram[2])
            for trigram in self.trigrams(text)
        )
        n_known = sum(self.counts[token] > 0 for token in tokens)
        return (
            len(tokens),
            n_known,
            base_score,
            base_score + sum(map(math.log10, ratios)),
        )


def assert_metrics_match(scored: dict, reference: ReferenceModel, texts: dict) -> None:
    assert scored.keys() == texts.keys()
    for doc_id, text in texts.items():
        *base_metrics, score = reference.figures(text)
        assert scored[doc_id][:3] == pytest.approx(base_metrics, rel=1e-9)
        assert scored[doc_id][3] == pytest.approx(score, rel=1e-4)


def test_scores_match_reference_and_beat_unigram_baseline(spark, tables, texts):
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    reference = ReferenceModel([text for n, text in texts.items() if n not in held_out])
    result = queries.language_model_scores(spark, tables)
    scored = index_by(result, "doc_id", *METRIC_COLUMNS, "held_out", "train_tokens")
    assert_metrics_match(scored, reference, texts)
    assert all(
        row[4:] == (n in held_out, reference.counts.total())
        for n, row in scored.items()
    )
    assert np.median([scored[n][3] - scored[n][2] for n in held_out]) > 0


@pytest.mark.parametrize("fan_out", [256, 3], ids=["directly", "through two relays"])
def test_sharded_model_handles_rare_words_skew_and_edge_cases(spark, tmp_path, fan_out):
    train_texts = [prose(n, 150) for n in range(40)] + EDGE_CASE_TEXTS
    train_texts += [
        " ".join(f"hot pair {word}" for word in prose(n, 100).split())
        for n in range(20)
    ]
    settings = ModelSettings(named_words=150, tokens_per_shard=500, fan_out=fan_out)
    model_dir = str(tmp_path / "a model")
    train_model(documents(spark, train_texts), settings, model_dir)
    model = load_model(spark, model_dir)
    texts = dict(enumerate([*train_texts, prose(99, 30_000), prose(98, 50, "fr")]))
    scored = index_by(
        score_documents(documents(spark, texts), model), "doc_id", *METRIC_COLUMNS
    )
    assert_metrics_match(scored, ReferenceModel(train_texts), texts)

    duplicate_docs = make_documents_df(
        spark, [(n, train_texts[0], None) for n in (1, 1, None)]
    )
    scores = index_by(
        score_documents(
            with_conflicting_columns(duplicate_docs, "score", "chunk"), model
        ),
        "doc_id",
        "score",
    )
    assert scores == pytest.approx({1: 2 * scored[0][3], None: scored[0][3]})


@pytest.mark.parametrize(
    "unseen", [[], [prose(98, 50, "fr"), None]], ids=["none", "two"]
)
def test_train_and_score_excludes_held_out_texts_from_training(spark, tmp_path, unseen):
    train_texts = [prose(n, 150) for n in range(20)] + EDGE_CASE_TEXTS
    held_out = dict(enumerate(unseen, len(train_texts)))
    model_dir = str(tmp_path / "model")
    model, scores = train_and_score(
        with_conflicting_columns(documents(spark, train_texts), "score", "chunk"),
        documents(spark, held_out),
        ModelSettings(named_words=150, tokens_per_shard=2000),
        model_dir,
    )
    reference = ReferenceModel(train_texts)
    assert_metrics_match(
        index_by(scores, "doc_id", *METRIC_COLUMNS),
        reference,
        dict(enumerate(train_texts)) | held_out,
    )
    assert (
        load_model(spark, model_dir).tokens == model.tokens == reference.counts.total()
    )


def test_words_outside_broadcast_vocabulary_keep_distinct_contexts(spark, as_if_huge):
    # These phrases are synthetic test data; the last one is deliberate gibberish.
    texts = dict(enumerate(["quartz vixen jumps", "jumps vixen quartz", "xqz zzk qqv"]))
    train_texts = [prose(n, 150) for n in range(10)] + [texts[0]]
    model = train_model(documents(spark, train_texts), ModelSettings(named_words=5))
    scored = index_by(
        score_documents(documents(spark, texts), model), "doc_id", *METRIC_COLUMNS
    )
    seen_gain, *unseen_gains = (scored[n][3] - scored[n][2] for n in texts)
    assert seen_gain > max(unseen_gains) + 5
    assert_metrics_match(scored, ReferenceModel(train_texts), texts)


@pytest.mark.parametrize("shards", [100, 1000, 100_000, 20_000_000])
def test_router_fan_out_is_bounded_for_any_shard_count(shards):
    counts = trigram_shards.IdCounts.of(np.array([shards]), np.array([1000]))
    router = ShardRouter(
        lambda: trigram_shards.ShardLayout("", counts, 1000), ModelSettings().fan_out
    )
    ids = np.random.default_rng(1).integers(4, 1000, 200_000)
    keys = trigram_shards.trigram_keys(ids, np.array([0, len(ids)]))
    batches = router.cut(*trigram_shards.sort_keys(keys))
    assert len(batches) <= 256 and sum(batches["size"].to_pylist()) == len(ids) + 1


def test_trigram_keys_do_not_collide_for_large_word_ids():
    ids = (
        np.random.default_rng(1)
        .choice([4, 5, 2**21 + 4, 2**30 + 4, 2**31 - 1], 500)
        .tolist()
    )
    keys = trigram_shards.trigram_keys(np.array(ids), np.array([0, len(ids)]))
    keys, counts = trigram_shards.sum_counts_by_key(
        [(keys, np.ones(len(ids) + 1, np.int64))]
    )
    expected = Counter(zip([BEGIN, *ids], [BEGIN, BEGIN, *ids], [*ids, END]))
    assert len(counts) == len(expected)
    keys, counts = trigram_shards.unpack(trigram_shards.pack(keys, counts), len(counts))
    trigrams = zip(*divmod(keys[0], 1 << trigram_shards.ID_BITS), keys[1])
    assert list(zip(trigrams, counts)) == sorted(expected.items())


def test_reference_model_probabilities_sum_to_one():
    train_texts = [prose(n, 150) for n in range(20)]
    exact_model = ReferenceModel(train_texts, rounded=float)
    quantised_model = ReferenceModel(train_texts)
    words = {*exact_model.counts, UNSEEN}
    rare_context = tuple(split_lowercase_words(train_texts[0])[:2])
    unseen_contexts = [(UNSEEN, "the"), (UNSEEN, UNSEEN), (END, END)]
    for context in [(BEGIN, BEGIN), ("of", "the"), rare_context, *unseen_contexts]:
        sums = [
            sum(m.probability(*context, w) for w in words)
            for m in (exact_model, quantised_model)
        ]
        assert sums == [pytest.approx(1), pytest.approx(1, abs=0.03)]


def test_handles_empty_input(spark):
    model = train_model(documents(spark, []))
    scored = index_by(
        score_documents(documents(spark, ["a b", None]), model),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert scored == {0: (3, 0, 0, 0), 1: (1, 0, 0, 0)}
    assert score_documents(documents(spark, []), model).isEmpty()


numbers = st.lists(st.integers(0, 300) | st.integers(0, 2**41), max_size=300)


@settings(deadline=None)
@given(numbers, numbers)
def test_elias_fano_lookup_and_search_match_numpy(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano.of(values)
    assert sequence.take(np.arange(len(values))).tolist() == values.tolist()
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()
