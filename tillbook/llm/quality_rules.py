"""Filter out documents whose character or word distribution diverges from their language's.

Each text is profiled with two histograms: characters by class, and words by whether they are one of
a language's most common. Each is compared with the language's reference by Jensen-Shannon distance
(base 2, so from 0 to 1). The first detects excessive symbols or capitals; the second detects
keyword lists and repeated words. Short texts have noisy histograms, so each check requires a
minimum length, and its threshold is relaxed to allow for sampling noise.

A language tag may be null or wrong, so a text that fails against its reference is rechecked against
the language whose common words it clearly uses. Low-quality text can carry any tag, so only a
language whose reference is *typical* of the whole corpus can serve as this fallback.

Only built-in functions are used. Texts are not shuffled as long as the references can be broadcast.
"""

import math
from dataclasses import dataclass
from unicodedata import category

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    octet_length,
    percentile,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.columns import (
    nest_row,
    let,
    once,
    null_to_empty,
    store,
    materialises_result,
    total,
    unnest_row,
    with_codegen_column,
)
from tillbook.skew import first_rows, lookup
from tillbook.skew.joins import fits_broadcast

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Up to this many repeated windows, a linear search is faster than sorting the windows with their
# positions. Both methods are exact.
_FEW_REPEATS = 64
# The histogram has two more bins: whitespace and all other letters.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "stop": "[.,]",
    "symbol": r"[^\p{L}\p{M}\p{N}\s.,]",
}
_LETTER = r"[\p{L}\p{M}]"
_LOWERCASE_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if category(letter) == "Ll"
)
# Word frequencies are the median over this many folds. Duplicate texts always share a fold.
FOLDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the two divergence checks."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.32
    # Texts with fewer characters or words automatically pass the corresponding check.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    # Multiple of the expected sampling divergence that is added to each threshold.
    noise_allowance: float = 2.0
    common_words: int = 20
    # A language needs this many documents long enough to compare, or it gets no reference.
    min_reference_documents: int = 10
    # A reference is typical if it is within this fraction of both thresholds of the corpus medians.
    typical_share_of_limits: float = 0.5
    # A text is mistagged if another language has over this many times as many common-word matches.
    mistagged_ratio: float = 2.0


@materialises_result("references")
def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the ``documents`` count, fitted ``reference`` and ``typical`` flag for each ``lang``.

    Documents are not sampled. Both histograms use medians, which makes them robust to low-quality
    and heavily duplicated texts. Rows with a null ``lang`` or ``text`` are ignored, and empty input
    returns no references.
    """
    docs = docs.select("lang", "text").dropna()
    # Rounding keeps the cardinality low, which limits the memory needed for an exact median.
    counts = let(
        _rare_characters(col("text")),
        lambda rare_chars: _class_counts(col("text"), rare_chars),
    )
    shares = let(counts, lambda counts: _proportions(counts, digits=3))
    medians = (median(col("shares")[i]) for i in range(len(CHARACTER_CLASSES) + 2))
    class_stats = (
        docs.filter(length("text") >= max(rules.min_chars_to_compare, 1))
        .select("lang", once(shares).alias("shares"))
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), array(*medians).alias("class_shares"))
        .filter(col("documents") >= rules.min_reference_documents)
    )
    common_words = col("common")
    other_share = greatest(1 - total(common_words["share"], "double"), lit(0.0))
    reference = struct(
        "lang",
        "class_shares",
        common_words["word"].alias("words"),
        array_append(common_words["share"], other_share).alias("word_shares"),
    )
    lang_stats = class_stats.join(_common_words(docs, rules.common_words), "lang")
    references = store(
        lang_stats.select("lang", "documents", reference.alias("reference")), "fitted"
    )
    return _flag_typical_references(references, rules)


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    References are fitted on ``docs`` unless provided. A document fails the base rules if it has too
    few words (including null or empty text) or too many in repeated windows. Otherwise it is kept
    if it is close to its language's reference. If its tag has no reference or appears to be wrong,
    the check falls back to the typical language with the most common-word matches; ties go to the
    language with more documents. If no reference applies, the distances are null and it is kept.

    Long texts are not truncated. Null and duplicate ids are passed through, other columns are
    ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", "text", "lang")
    return _with_verdict(docs, references, rules).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    evaluated_docs = _with_verdict(
        nest_row(docs, "doc_id", "text", "lang"), references, rules
    )
    return unnest_row(evaluated_docs.filter("verdict.kept"))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two histograms with the same bins, or null if either is empty."""

    def bin_divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q)
        )
        return sum(kl_terms) / 2

    divergence = total(
        zip_with(let(left, _proportions), let(right, _proportions), bin_divergence),
        "double",
    )
    return sqrt(F.abs(divergence))


def _with_verdict(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    references = fit_references(docs, rules) if references is None else references
    text = null_to_empty("text")
    words = col("words")
    rare_chars = col("rare")
    docs, detected_lang = _detect_language(docs, references.filter("typical"))
    enriched_docs = lookup(
        docs, references.select("lang", "reference"), "lang", "left", row_id="doc_id"
    )
    base_metrics, fit = col("base"), col("fit")
    base_failed = (base_metrics["n_words"] < rules.min_words) | (
        100 * base_metrics["n_repeat_words"]
        > rules.max_repeat_percent * base_metrics["n_words"]
    )
    # Skip the fallback for texts that fail the base rules, as they are rejected in any language.
    detected_lang = when(~base_failed, detected_lang)
    n_spaces = (length(text) - base_metrics["word_chars"]).cast("int")
    profile = struct(
        _class_counts(text, rare_chars, n_spaces).alias("classes"),
        size(words).alias("n_words"),
        _normalise_text(text).alias("lowered"),
    )
    derived_columns = {
        "words": _words(text),
        "rare": _rare_characters(text),
        "windows": _window_hashes(words),
        "in_order": when(_repeat_count(col("windows")) > 0, sort_array("windows")),
        "base": _base_measures(text, words, rare_chars),
        "profile": profile,
        "fit": _best_fit(col("profile"), col("reference"), detected_lang, rules),
    }
    for name, expr in derived_columns.items():
        enriched_docs = with_codegen_column(enriched_docs, name, expr)
    verdict = struct(
        "base.*",
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(fit["excess"] <= 1, lit(True))).alias("kept"),
        *(
            fit[name].alias(name)
            for name in ("reference_lang", "class_distance", "word_distance")
        ),
    )
    return enriched_docs.withColumn("verdict", verdict)


def _flag_typical_references(references: DataFrame, rules: QualityRules) -> DataFrame:
    """Flag references whose character classes and common-word share are near the corpus medians."""
    reference = col("reference")
    n_classes = len(CHARACTER_CLASSES) + 2
    other_share = element_at(reference["word_shares"], -1)
    checks = (
        (reference["class_shares"], n_classes, rules.max_class_distance),
        (array(1 - other_share, other_share), 2, rules.max_word_distance),
    )
    flagged = references.withColumn("typical", lit(True))
    for shares, n_bins, threshold in checks:
        medians = (percentile(shares[i], 0.5, col("documents")) for i in range(n_bins))
        flagged = flagged.withColumn(
            "usual", once(references.agg(array(*medians)).scalar())
        )
        distance = jensen_shannon_distance(shares, col("usual"))
        within_threshold = distance <= rules.typical_share_of_limits * threshold
        flagged = flagged.withColumn("typical", col("typical") & within_threshold).drop(
            "usual"
        )
    return flagged


def _detect_language(
    docs: DataFrame, references: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the documents and a column for the ``reference`` with the most common-word ``hits``.

    References small enough to broadcast are evaluated only for rows that need a fallback. Otherwise
    they are joined to the words of every text.
    """
    text = null_to_empty("text")
    neg_doc_count = (-col("documents")).alias("smaller")
    if fits_broadcast(references):

        def score_language(language: Column) -> Column:
            hits = regexp_count(
                "profile.lowered", _common_words_pattern(language["reference"]["words"])
            )
            sort_key = struct((-hits).alias("fewer"), language.alias("language")).alias(
                "order"
            )
            return struct(
                sort_key, language["reference"].alias("reference"), hits.alias("hits")
            )

        languages = references.agg(
            collect_list(struct(neg_doc_count, "reference"))
        ).scalar()
        detected_lang = array_min(transform("languages", score_language))
        return docs.withColumn("languages", once(languages)), detected_lang

    docs = docs.withColumn("digest", sha2(text, 256))
    distinct_texts = docs.select("digest", "text").dropDuplicates(["digest"])
    occurrences = distinct_texts.select(
        "digest", explode(_leading_letters(text)).alias("word")
    )
    occurrences = store(occurrences.groupBy("digest", "word").count(), "word-uses")
    common_words = references.select(
        "lang", neg_doc_count, explode("reference.words").alias("word")
    )
    best_matches = (
        lookup(occurrences, common_words, "word", row_id="digest")
        .groupBy("digest", "smaller", "lang")
        .agg((-F.sum("count")).alias("fewer"))
        .groupBy("digest")
        .agg(F.min(struct("fewer", "smaller", "lang")).alias("best"))
        .select(
            "digest",
            col("best.lang").alias("guess"),
            (-col("best.fewer")).alias("hits"),
        )
    )
    default_lang = references.agg(F.min(struct(neg_doc_count, "lang"))["lang"]).scalar()
    docs_with_lang = lookup(
        docs, store(best_matches, "guesses"), "digest", "left", row_id="doc_id"
    )
    docs_with_lang = docs_with_lang.withColumn("guess", coalesce("guess", default_lang))
    reference_lookup = references.select("lang", "reference").toDF("guess", "likeliest")
    hits = coalesce("hits", lit(0)).alias("hits")
    detected_lang = when(
        isnotnull("guess"), struct(col("likeliest").alias("reference"), hits)
    )
    return (
        lookup(docs_with_lang, reference_lookup, "guess", "left", row_id="doc_id"),
        detected_lang,
    )


def _words(text: Column) -> Column:
    """Split on whitespace, which in Spark regexes is only space and tab through carriage return."""
    return array_remove(split(text, r"\s"), "")


def _rare_characters(text: Column) -> Column:
    """Strip spaces and Latin-1 lowercase letters, the bulk of most texts, to speed up counting."""
    # An enumerated character class is one table lookup; a range makes it a chain of comparisons.
    return regexp_replace(text, f"[ {_LOWERCASE_LETTERS}]+", "")


def _base_measures(text: Column, words: Column, rare_chars: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(rare_chars, lit(SYMBOLS)),
        "n_dup_lines": let(lines, _repeat_count),
        "n_repeat_words": _count_words_in_repeats(col("windows"), col("in_order")),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each window from the hashes of the bigrams that cover it."""

    def hash_windows(bigrams: Column) -> Column:
        first_bigrams = F.slice(
            bigrams, 1, greatest(size(bigrams) - (REPEAT_WINDOW - 1), lit(0))
        )
        offsets = (*range(2, REPEAT_WINDOW - 2, 2), REPEAT_WINDOW - 2)
        return transform(
            first_bigrams, lambda x, i: xxhash64(x, *(bigrams[i + n] for n in offsets))
        )

    next_words = F.slice(words, 2, size(words))
    return let(zip_with(words, next_words, lambda x, y: xxhash64(x, y)), hash_windows)


def _count_words_in_repeats(windows: Column, sorted_windows: Column) -> Column:
    """Count words covered by repeated windows. Sorting keeps this O(n log n) for long texts."""

    def find_duplicates(hashes: Column) -> Column:
        return array_distinct(F.filter(hashes, lambda x, i: x == get(hashes, i + 1)))

    def find_positions(duplicates: Column) -> Column:
        positions = transform(
            windows, lambda x, i: when(array_contains(duplicates, x), i)
        )
        linear_search = when(size(duplicates) <= _FEW_REPEATS, array_compact(positions))
        return linear_search.otherwise(
            let(sort_array(indexed_windows), find_positions_in_sorted)
        )

    def find_positions_in_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_items, i + offset)["window"] for offset in (-1, 1)
            )
            return (item["window"] == prev_hash) | (item["window"] == next_hash)

        return sort_array(F.filter(sorted_items, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        def count_non_overlapping(position: Column, i: Column) -> Column:
            return least(get(positions, i + 1) - position, lit(REPEAT_WINDOW))

        return total(transform(positions, count_non_overlapping))

    indexed_windows = transform(
        windows,
        lambda window, position: struct(
            window.alias("window"), position.alias("place")
        ),
    )
    positions = let(find_duplicates(sorted_windows), find_positions)
    return when(
        sorted_windows.isNotNull(), let(positions, count_covered_words)
    ).otherwise(0)


def _repeat_count(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _best_fit(
    profile: Column,
    tagged_reference: Column,
    detected_lang: Column,
    rules: QualityRules,
) -> Column:
    """Compare with the tagged language, or the detected one if that fails and looks mistagged."""

    def resolve_fit(fit: Column) -> Column:
        def compute_fallback_fit(candidate: Column) -> Column:
            mistagged = fit.isNull() | (
                candidate["hits"] > rules.mistagged_ratio * fit["hits"]
            )
            return when(
                candidate.isNotNull() & mistagged,
                _reference_fit(profile, candidate["reference"], rules),
            )

        return coalesce(
            when(fit["excess"] <= 1, fit), let(detected_lang, compute_fallback_fit), fit
        )

    return let(
        when(
            tagged_reference.isNotNull(),
            _reference_fit(profile, tagged_reference, rules),
        ),
        resolve_fit,
    )


def _reference_fit(profile: Column, reference: Column, rules: QualityRules) -> Column:
    """Return a struct of ``excess`` (the larger distance-to-threshold ratio) and both distances."""
    counts = _word_counts(profile["lowered"], reference["words"], profile["n_words"])
    return let(
        counts, lambda counts: _fit_from_counts(profile, counts, reference, rules)
    )


def _fit_from_counts(
    profile: Column, word_counts: Column, reference: Column, rules: QualityRules
) -> Column:
    n_chars = total(profile["classes"])
    n_words = profile["n_words"]
    class_distance = jensen_shannon_distance(
        profile["classes"], reference["class_shares"]
    )
    word_distance = jensen_shannon_distance(word_counts, reference["word_shares"])
    distances = array(
        when(n_chars >= rules.min_chars_to_compare, class_distance),
        when(n_words >= rules.min_words_to_compare, word_distance),
    )

    def adjust_threshold(
        max_distance: float, shares: Column, sample_size: Column
    ) -> Column:
        sampling_noise = (size(shares) - 1) / (
            8 * math.log(2) * greatest(sample_size, lit(1))
        )
        return sqrt(max_distance**2 + rules.noise_allowance * sampling_noise)

    def build_result(pair: Column) -> Column:
        excess = greatest(
            pair[0]
            / adjust_threshold(
                rules.max_class_distance, reference["class_shares"], n_chars
            ),
            pair[1]
            / adjust_threshold(
                rules.max_word_distance, reference["word_shares"], n_words
            ),
            lit(0.0),
        )
        return struct(
            excess.alias("excess"),
            reference["lang"].alias("reference_lang"),
            pair[0].alias("class_distance"),
            pair[1].alias("word_distance"),
            (n_words - element_at(word_counts, -1)).alias("hits"),
        )

    return let(distances, build_result)


def _class_counts(
    text: Column, rare_chars: Column, n_spaces: Column | None = None
) -> Column:
    if n_spaces is None:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        n_spaces += regexp_count(rare_chars, lit(r"\s"))
    counts = (
        regexp_count(rare_chars, lit(pattern)) for pattern in CHARACTER_CLASSES.values()
    )
    return _append_remainder(array(*counts, n_spaces), length(text))


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and prepend a space, so that whitespace precedes every word."""
    return concat(lit(" "), lower(text))


def _leading_letters(text: Column) -> Column:
    """Extract each word's leading letters in lowercase, or an empty string if it has none."""
    return regexp_extract_all(_normalise_text(text), lit(rf"\s(?:({_LETTER}++)|\S)"), 1)


def _common_words_pattern(common_words: Column) -> Column:
    """Build a regex that matches any of ``common_words`` in the output of ``_normalise_text``."""
    # The lookahead rejects most words by length before any alternative is tried.
    length_cutoff = array_max(transform(common_words, lambda word: length(word))) + 1
    template = rf"\s(?![a-z]{{%d}})(%s)(?!{_LETTER})"
    return format_string(template, length_cutoff, array_join(common_words, "|"))


def _word_counts(
    normalised_text: Column, common_words: Column, n_words: Column
) -> Column:
    """Count each common word, ignoring trailing punctuation, with a final bin for all others."""

    def count_matches(delimited: Column) -> Column:
        def count_word(word: Column) -> Column:
            stripped = replace(delimited, concat(lit("<"), word, lit(">")), word)
            return shiftright(octet_length(delimited) - octet_length(stripped), 1)

        return transform(common_words, count_word)

    matches = array_join(
        regexp_extract_all(normalised_text, _common_words_pattern(common_words), 1),
        "><",
    )
    return _append_remainder(
        let(concat(lit("<"), matches, lit(">")), count_matches), n_words
    )


def _append_remainder(counts: Column, total_count: Column) -> Column:
    return let(
        counts, lambda counts: array_append(counts, total_count - total(counts, "int"))
    )


def _proportions(counts: Column, digits: int | None = None) -> Column:
    def normalise(count: Column, total_count: Column) -> Column:
        ratio = try_divide(count, total_count)
        return ratio if digits is None else F.round(ratio, digits)

    total_count = total(counts, "double")
    return let(
        total_count, lambda n: transform(counts, lambda count: normalise(count, n))
    )


def _common_words(docs: DataFrame, top_k: int) -> DataFrame:
    """Return, per language, the top words in most folds and their median shares as ``common``."""
    fold = pmod(xxhash64("text"), FOLDS).alias("fold")
    words = once(_leading_letters(col("text"))).alias("words")
    occurrences = docs.select("lang", fold, words).select(
        "lang", "fold", explode("words").alias("word")
    )
    counts = store(occurrences.groupBy("lang", "fold", "word").count(), "word-counts")
    totals = counts.groupBy("lang", "fold").agg(F.sum("count").alias("total"))
    non_empty_words = counts.filter(col("word") != "")
    shares = (
        first_rows(
            non_empty_words, ["lang", "fold"], [desc("count"), "word"], 2 * top_k
        )
        .join(totals, ["lang", "fold"])
        .groupBy("lang", "word")
        .agg(
            median(col("count") / col("total")).alias("share"),
            F.count("*").alias("folds"),
        )
        .filter(2 * col("folds") > FOLDS)
    )
    return (
        first_rows(shares, ["lang"], [desc("share"), "word"], top_k)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("word", "share"))).alias("common"))
    )
