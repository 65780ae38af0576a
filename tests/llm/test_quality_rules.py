import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase

import pytest
from pyspark.sql.functions import array, lit

from tests.checks import index_by, get_executed_plan, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents_df,
    documents,
    prose,
    stored,
)
from tests.llm.plain_quality import fit_language_profiles, evaluate_quality
from tillbook.llm import queries
from tillbook.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_documents,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
    )
    return *metrics, len(repeated_positions), failed


def make_clean_rows() -> list[tuple]:
    return [(n, prose(n, 200, lang), lang) for n, lang in enumerate(["en", "fr"] * 30)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_documents_df(spark, make_clean_rows()))


def test_query_matches_expected_metrics_and_quality_labels(
    spark, tables, texts, quality
):
    result_df = queries.quality_rules(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_executed_plan(result_df)
    )
    actual = index_by(result_df, "doc_id", *BASE_COLUMNS, "kept")
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: base_measures(texts[n]) for n in texts
    }
    assert not any(failed and kept for *_, failed, kept in actual.values())
    confusion_matrix = Counter(
        (label, actual[n][-1]) for n, label in quality.items() if not actual[n][-2]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.fixture(scope="module")
def table_rows(tables, texts) -> list[tuple]:
    langs = stored(tables, "documents", "doc_id", "lang")
    return [(doc_id, text, langs[doc_id]) for doc_id, text in texts.items()]


@pytest.mark.parametrize("size", ["broadcast", "as_if_huge"])
def test_profiles_distances_and_decisions_match_python_implementation(
    spark, table_rows, size, request
):
    if size == "as_if_huge":
        request.getfixturevalue(size)
    relabeled_rows = [
        (-1 - n, text, [None, "fr", "rare"][n % 3]) for n, text, _ in table_rows[:27]
    ]
    uppercase_rows = [(-100 - n, text.upper(), "und") for n, text, _ in table_rows[:30]]
    edge_case_rows = [(-200 - n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows = table_rows + relabeled_rows + uppercase_rows + edge_case_rows
    expected_profiles = fit_language_profiles(rows)
    references_df = fit_references(make_documents_df(spark, rows))
    actual_profiles = index_by(
        references_df, "lang", "documents", "typical", "reference"
    )
    assert actual_profiles.keys() == expected_profiles.keys()
    for lang, (count, typical, reference) in actual_profiles.items():
        assert (count, typical, reference["words"]) == expected_profiles[lang][:3]
        assert reference["word_shares"] == pytest.approx(
            expected_profiles[lang].word_shares
        )
        assert reference["class_shares"] == pytest.approx(
            expected_profiles[lang].class_shares
        )

    evaluated_df = evaluate_documents(make_documents_df(spark, rows), references_df)
    decisions = index_by(
        evaluated_df,
        "doc_id",
        "kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    )
    for doc_id, text, lang in rows:
        expected = evaluate_quality(
            text or "", lang, expected_profiles, base_measures(text)[-1]
        )
        assert decisions[doc_id] == pytest.approx(expected)


def test_low_quality_documents_with_separate_language_tags_do_not_affect_others(
    spark, table_rows
):
    def get_keep_flags(rows: list[tuple]) -> dict:
        evaluated_df = evaluate_documents(make_documents_df(spark, rows))
        return index_by(evaluated_df.where("doc_id >= 0"), "doc_id", "kept")

    def make_long_word_text(seed: int) -> str:
        return " ".join(word for word in prose(seed, 400).split() if len(word) > 4)

    rows = table_rows + [(10**6 + n, make_long_word_text(n), "en") for n in range(5)]
    baseline = get_keep_flags(rows)
    rng = random.Random(1)
    rejected_texts = [
        text for n, text, _ in rows if not baseline[n] and not base_measures(text)[-1]
    ]
    injected_rows = [
        (-1, text, f"junk{n}")
        for n in range(6)
        for text in rng.sample(rejected_texts, 12)
    ]
    injected_rows += [
        (-1, text, f"copies{n}")
        for n, text in enumerate(rejected_texts[::12])
        for _ in range(12)
    ]
    injected_rows += [(-1, make_long_word_text(100 + n), "lists") for n in range(12)]
    assert len(rejected_texts) > 50 and get_keep_flags(rows + injected_rows) == baseline


def test_base_metrics_for_edge_case_and_very_long_texts(spark, references):
    threshold_text = "a b c d e " * 2 + prose(1, 40)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text.rpartition(" ")[0],
        prose(2, 60_000) + prose(2, 100),
    ]
    actual = index_by(
        evaluate_documents(documents(spark, edge_cases), references),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert actual == dict(enumerate(map(base_measures, edge_cases)))
    assert [actual[len(EDGE_CASE_TEXTS) + n][-1] for n in (0, 1)] == [False, True]


def test_character_class_and_word_histograms_detect_low_quality_text(spark, references):
    words = prose(100, 400).split()
    rows = [
        (0, " ".join(words), "en"),
        (1, " ".join(words).upper(), "en"),
        (2, "$$$ ".join(words), "en"),
        (3, " ".join(word for word in prose(101, 900).split() if len(word) > 5), "en"),
        (4, prose(102, 300, "fr"), "en"),
        (5, prose(103, 300, "fr"), None),
        (6, "A B C D E F G H I J K", "en"),
    ]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows), references)
    decisions = index_by(evaluated_df, "doc_id", "kept", "reference_lang")
    assert [decisions[n][0] for n in range(7)] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert decisions[4][1] == decisions[5][1] == "fr"


def test_reference_is_robust_to_spam_in_one_third_of_rows(spark, as_if_huge):
    clean_rows = [(n, prose(n, 200), "en") for n in range(60)]
    spam_text = " ".join(f"BUY pills{n}!!!" for n in range(300))
    rows = clean_rows + [(100 + n, spam_text, "en") for n in range(30)]
    keep_flags = index_by(
        evaluate_documents(make_documents_df(spark, rows)), "doc_id", "kept"
    )
    assert keep_flags == {doc_id: doc_id < 100 for doc_id, _, _ in rows}


def test_common_words_may_have_any_length(spark):
    # Two synthetic languages: one has a single long common word, the other has only long words.
    rows = [
        (n, re.sub(r"\bthe\b", "nevertheless", prose(n, 200)), "one") for n in range(15)
    ]
    rows += [
        (15 + n, re.sub(r"\w+", r"\g<0>ssaan", prose(n, 200)), "all") for n in range(15)
    ]
    references_df = fit_references(make_documents_df(spark, rows))
    words_by_lang = index_by(
        references_df.select("lang", "reference.words"), "lang", "words"
    )
    assert words_by_lang.keys() == {"one", "all"}
    assert {"nevertheless", "of"} <= set(words_by_lang["one"])
    assert {"thessaan", "ofssaan"} <= set(words_by_lang["all"])


def test_mislabeled_text_is_evaluated_against_all_languages(spark):
    # Generate synthetic languages with a Caesar shift.
    def make_shifted_text(seed: int, word_count: int, shift: int) -> str:
        letters = ascii_lowercase[shift:] + ascii_lowercase[:shift]
        return prose(seed, word_count).translate(
            str.maketrans(ascii_letters, letters + letters.upper())
        )

    corpus = [
        (n, make_shifted_text(n, 200, k), f"l{k}")
        for k in range(17)
        for n in range(30 - k)
    ]
    references_df = fit_references(make_documents_df(spark, corpus))
    tags = {0: None, 7: "l16", 8: None, 15: "unknown", 16: "l0"}
    rows = [
        (k, make_shifted_text(99, 600, k), tag) for k, tag in {**tags, 20: None}.items()
    ]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows), references_df)
    decisions = index_by(evaluated_df, "doc_id", "kept", "reference_lang")
    assert not decisions.pop(20)[0]
    assert decisions == {k: (True, f"l{k}") for k in tags}


def test_applies_only_base_rules_without_a_reference(spark):
    uppercase_text = prose(1, 200).upper()
    rows = [
        (1, uppercase_text, "en"),
        (1, uppercase_text, "en"),
        (None, "too short", None),
    ]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows)).select(
        "doc_id", "kept", "class_distance"
    )
    assert Counter(to_tuples(evaluated_df)) == {
        (1, True, None): 2,
        (None, False, None): 1,
    }
    assert evaluate_documents(documents(spark, [])).isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 1], [5, 5]), ([1, 0], [0, 3]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    (actual,) = spark.range(1).select(array(*distances)).first()
    assert actual == pytest.approx([0, 1, partial_overlap_distance, None])
