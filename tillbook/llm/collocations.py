"""Rank collocations using the phrase counts of a ``de_bruijn`` graph.

A phrase with count ``a`` can be split into two parts with counts ``l`` and ``r``. The association
score ``a * a / (l * r)`` is 1 if the parts only occur together, and near 0 if they co-occur by
chance. A phrase's score is the minimum over all of its splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.columns import store, materialises_result
from tillbook.llm.de_bruijn import DeBruijnGraph, build_graph, first_words, last_words
from tillbook.session import get_shuffle_partitions
from tillbook.skew import first_rows, lookup

PERFECT_SCORE = 1_000_000

# Resolution of the log-scale score histogram, which has at most 160 bands.
_BANDS_PER_DOUBLING = 8
# Maximum number of partial top-k lists merged by one task.
_SHORTLISTS_PER_TASK = 16


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for candidate phrases, and the number of results per language."""

    max_words: int = 3
    min_count: int = 10
    # A phrase is a fragment if one longer phrase covers at least this share of its occurrences.
    fragment_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.fragment_percent <= 100:
            raise ValueError("fragment_percent must be from 0 to 100.")


@materialises_result("collocations")
def mine_collocations(
    docs: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top-scoring phrases in ``text`` per ``lang``, excluding fragments of longer ones.

    Each row has ``lang``, a 1-based ``rank``, ``phrase``, the counts ``a``, ``l`` and ``r`` of its
    lowest-scoring split, the language's word count ``n``, and ``score`` in millionths, rounded
    down. For maximum-length phrases, ``path_words`` is the length of the fixed passage that always
    contains the phrase, which distinguishes boilerplate from standalone collocations.

    Ties between splits go to the leftmost. Ties in score are broken by count, then by the phrase's
    bytes. Languages without candidates produce no rows, nor does empty input. See ``build_graph``
    for tokenization and the handling of nulls, duplicate rows and very long texts.
    """
    graph = build_graph(docs, mining.max_words, mining.min_count)
    scored = _find_weakest_splits(
        store(_find_candidates(graph, mining), "candidates"), graph
    )
    top_phrases = _top_k_per_language(
        _prune_by_histogram(store(scored, "scores"), mining.top), mining.top
    )
    return top_phrases.join(
        graph.totals.withColumnRenamed("weight", "n"), "lang"
    ).select(
        "lang",
        col("position").cast("bigint").alias("rank"),
        *("phrase", "a", "l", "r", "n", "score", "path_words"),
    )


def split_score(joint: Column, left: Column, right: Column) -> Column:
    """Score a split from its joint, left and right counts. Exact for counts of up to 16 digits."""
    joint, left, right = (count.cast("decimal(19,0)") for count in (joint, left, right))
    return call_function("div", joint * joint * PERFECT_SCORE, left * right)


def _find_candidates(graph: DeBruijnGraph, mining: MiningConfig) -> DataFrame:
    """Return non-fragment phrases. Interior path nodes are always fragments, so are skipped."""
    shorter_phrases = graph.phrases.filter(col("n_words") >= 2)
    phrases = graph.edges().unionByName(shorter_phrases, allowMissingColumns=True)
    words = split("phrase", " ")
    subphrases = (
        when(
            col("n_words") >= max(start + size, size + 1),
            F.slice(words, start + 1, size),
        )
        for size in range(2, mining.max_words + 1)
        for start in range(mining.max_words - size + 1)
    )
    enclosing_counts = (
        phrases.select(
            "lang", "weight", explode(array_compact(array(*subphrases))).alias("part")
        )
        .groupBy("lang", concat_ws(" ", "part").alias("phrase"))
        .agg(F.max("weight").alias("held"))
    )
    is_fragment = 100 * col("held") >= mining.fragment_percent * col("weight")
    return (
        phrases.join(enclosing_counts, ["lang", "phrase"], "left")
        .filter(isnull("held") | ~is_fragment)
        .select("lang", "phrase", "n_words", "path_words", col("weight").alias("a"))
    )


def _find_weakest_splits(candidates: DataFrame, graph: DeBruijnGraph) -> DataFrame:
    split_index = col("cut")
    length = col("n_words")
    with_counts = splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), length - 1))
    ).withColumns(
        {"first": first_words(split_index), "rest": last_words(length - split_index)}
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        counts = graph.phrases.select("lang", "phrase", "weight").toDF(
            "lang", part_col, count_col
        )
        with_counts = lookup(
            with_counts,
            counts,
            ["lang", part_col],
            "left",
            row_id="phrase",
            like=splits,
        )
        # An unmatched part is an interior node of the phrase's path, so it has the same weight.
        with_counts = with_counts.withColumn(count_col, coalesce(count_col, "a"))
    scored_split = struct(split_score(*map(col, "alr")).alias("score"), "cut", "l", "r")
    group_cols = ["lang", "phrase", "path_words", "a"]
    return (
        with_counts.groupBy(*group_cols)
        .agg(F.min(scored_split).alias("weakest"))
        .select(*group_cols, "weakest.*")
    )


def _prune_by_histogram(scored: DataFrame, k: int) -> DataFrame:
    """Use a per-language score histogram to drop phrases that cannot rank in the top ``k``."""
    banded = scored.withColumn(
        "band", floor(_BANDS_PER_DOUBLING * log2(col("score") + 1))
    )
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    histogram = banded.groupBy("lang", "band").count().withColumn("above", count_above)
    top_bands = store(
        histogram.filter(col("above") < k).select("lang", "band"), "bands"
    )
    return lookup(banded, top_bands, ["lang", "band"], "left_semi", row_id="phrase")


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language.

    Partial top-k lists are merged in stages so that no task sorts an entire language.
    """
    order_by = [desc("score"), desc("a"), "phrase"]
    num_buckets = get_shuffle_partitions(scored.sparkSession)
    while num_buckets > 1:
        bucketed = scored.withColumn("shortlist", pmod(xxhash64("phrase"), num_buckets))
        scored = first_rows(bucketed, ["lang", "shortlist"], order_by, k)
        num_buckets = -(-num_buckets // _SHORTLISTS_PER_TASK)
    return first_rows(scored, ["lang"], order_by, k)
