import math
import zlib
from itertools import pairwise, product
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import index_by, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    make_df,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import crf, queries
from tillbook.llm.line_features import FEATURES
from tillbook.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_classifier,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted synthetic prose as low-quality test data."""
    return prose(seed, words).replace(" ", "### ")


def reference_features(line: str, previous_lines: list[str]) -> list[float]:
    n_bytes = len(line.encode())
    words = [word.encode() for word in split_lowercase_words(line)]
    punctuation = (".,;:", "!?", "#$%&*+<=>@\\^_`|~", "\"'()-/[]{}")
    char_classes = (ascii_uppercase, digits, " \t\v\f\r", *punctuation)
    n_words = max(len(words), 1)
    return [
        *(
            math.sqrt(sum(map(line.count, chars)) / max(n_bytes, 1))
            for chars in char_classes
        ),
        sum(len(word) <= 3 for word in words) / n_words,
        sum(left == right for left, right in pairwise(words)) / n_words,
        (len(words) - len(set(words))) / n_words,
        math.log1p(sum(map(len, words)) / n_words) / 2,
        math.log1p(n_bytes) / 5,
        not words,
        bool(words) and words[-1].endswith(b"."),
        bool(words) and line in previous_lines,
    ]


def reference_score(text: str | None, weights: np.ndarray) -> float:
    """Return the expected fraction of characters in good lines by enumerating all labellings."""
    lines = (text or "").split("\n")
    features = [reference_features(line, lines[:i]) for i, line in enumerate(lines)]
    windows = zip(features, [features[0], *features], [*features[1:], features[-1]])
    scores = [
        np.dot([*current, *previous, *following, 1], weights[:-4])
        for current, previous, following in windows
    ]
    line_lengths = [len(line) + 1 for line in lines]
    path_weights = []
    good_fractions = []
    for labelling in product((0, 1), repeat=len(lines)):
        transition_score = sum(
            weights[-4:][2 * first + second] for first, second in pairwise(labelling)
        )
        path_weights.append(math.exp(np.dot(scores, labelling) + transition_score))
        good_fractions.append(np.dot(line_lengths, labelling) / sum(line_lengths))
    return np.average(good_fractions, weights=path_weights)


def test_document_scores_match_brute_force_reference(spark, texts):
    short_texts = [
        *EDGE_CASE_TEXTS,
        *(text for text in texts.values() if text.count("\n") < 8),
    ]
    weights = np.random.default_rng(1).normal(scale=0.5, size=3 * len(FEATURES) + 1 + 4)
    docs = with_conflicting_columns(
        documents(spark, short_texts), "score", "line_scores"
    )
    expected = {
        doc_id: reference_score(text, weights)
        for doc_id, text in enumerate(short_texts)
    }
    assert index_by(score_quality(docs, weights), "doc_id", "score") == pytest.approx(
        expected, abs=1e-5
    )


def test_held_out_accuracy(spark, tables, texts, quality):
    result = queries.quality_classifier(spark, tables)
    scored = index_by(result, *result.columns)
    assert scored.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for true_label in (0, 1):
        predictions = [
            scored[n][2]
            for n, label in quality.items()
            if label == true_label and scored[n][0]
        ]
        assert predictions.count(true_label) >= 0.9 * len(predictions) > 0


def test_weights_lines_by_length_and_scores_edge_cases(spark):
    docs = documents(spark, [(prose if n % 3 else junk)(n, 150) for n in range(90)])
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    weights = train_classifier(
        docs, make_labels_df(spark, labels), TrainingConfig(max_documents=60)
    )
    noisy_labels_df = make_labels_df(
        spark, [*labels, *labels, (None, 1), (500, 0), (1, None), (2, 7)]
    )
    retrained_weights = train_classifier(
        docs.union(docs), noisy_labels_df, TrainingConfig(max_documents=60)
    )
    assert retrained_weights == pytest.approx(weights)

    good_text = prose(100, 300)
    bad_text = junk(101, 100)
    texts = [
        f"{good_text}\n{bad_text}",
        good_text,
        bad_text,
        "x\n" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*((n, text, None) for n, text in enumerate(texts)), (None, good_text, "fr")]
    scores = index_by(
        score_quality(make_documents_df(spark, rows), weights), "doc_id", "score"
    )
    assert scores[0] == pytest.approx(len(good_text) / len(texts[0]), abs=0.08)
    assert scores[1] == scores[None] > 0.9 and scores[2] < 0.1
    assert scores[4] == scores[5] and all(0 <= score <= 1 for score in scores.values())


def test_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, ["some text", None])
    weights = train_classifier(docs, make_labels_df(spark, []))
    assert to_tuples(score_quality(docs, weights).select("score")) == [(0.5,), (0.5,)]
    assert score_quality(documents(spark, []), weights).isEmpty()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5])
    features = rng.normal(size=(9, 2))
    weights = rng.normal(size=6)
    scores = features @ weights[:2]
    transitions = weights[2:].reshape(2, 2)
    paths = np.array(list(product((0, 1), repeat=9)))
    edges = [edge for chain in ([0, 1, 2], [4, 5, 6, 7, 8]) for edge in pairwise(chain)]
    probabilities = np.exp(
        paths @ scores + sum(transitions[paths[:, a], paths[:, b]] for a, b in edges)
    )
    probabilities /= probabilities.sum()
    assert crf.compute_marginals(scores, lengths, transitions) == pytest.approx(
        probabilities @ paths
    )

    def loss(params):
        return crf.negative_log_likelihood(features, paths[300], lengths, params)

    steps = np.eye(6) * 1e-6
    numerical_gradient = [
        (loss(weights + step)[0] - loss(weights - step)[0]) / 2e-6 for step in steps
    ]
    assert loss(weights)[0] == pytest.approx(-np.log(probabilities[300]))
    assert loss(weights)[1] == pytest.approx(numerical_gradient, abs=1e-6)
