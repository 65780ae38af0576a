"""Train a trigram language model on a corpus and score documents with it.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The model
interpolates trigrams, bigrams and unigrams using absolute discounting; unigrams use additive
smoothing, with one slot for out-of-vocabulary words. Every training word has a unique id and no
n-gram is pruned, so the probabilities sum to one up to quantisation error.

N-grams are stored as sharded Elias-Fano tries (``trigram_shards``) that are never broadcast.
Instead, lookups are shuffled to the shards in compressed ``parcels``, and each task memory-maps
only the shards its parcels reference. The vocabulary is also a table: a bounded number of the most
frequent words are broadcast, and the remaining word ids are resolved with a join.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    xxhash64,
)

from tillbook.llm.arrays import (
    iter_chunks,
    dictionary_encode_words,
    get_list_lengths,
    list_array,
    lengths_to_offsets,
    segment_sums,
)
from tillbook.llm.columns import shuffle_files_dropped, store, materialises_result
from tillbook.llm.parcels import (
    PARCEL_SCHEMA,
    ShardRouter,
    split_into_bundles,
    unpack_bundle,
    unpack_parcels,
    build_parcels,
)
from tillbook.llm.trigram_shards import (
    BEGIN,
    END,
    FIRST_WORD,
    ID_BITS,
    ID_MASK,
    UNSEEN,
    IdCounts,
    ShardLayout,
    sum_counts_by_key,
    bigram_keys,
    distinct_keys,
    pack,
    pack_numbers,
    sort_keys,
    trigram_keys,
    unpack_numbers,
)
from tillbook.skew import number_rows
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import scratch_folder, scratch_scope

_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_SEARCH = 4
# The two largest shuffles run in waves; each frees its shuffle files before the next starts.
_TRIE_WAVES = 4
_SCORING_WAVES = 2
# Sentinel for the end token in the word counts. No real word is the empty string.
_END_WORD = ""

# A broadcast word's code is its id. Codes above the broadcast ids index into ``rare``.
_CHUNK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, codes binary, rare array<string>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing and storage settings for a model."""

    # Number of most frequent words to broadcast so they skip the join. Does not affect scores.
    named_words: int = 1 << 18
    discount: float = 0.9
    smoothing: float = 0.1
    # Bounds per-task memory. Does not affect scores.
    tokens_per_shard: int = 1 << 20
    # Maximum number of parcels per text chunk. Does not affect scores.
    fan_out: int = 256

    def __post_init__(self) -> None:
        max_words = ID_MASK - FIRST_WORD
        if not 0 < self.named_words <= max_words or not 0 < self.discount < 1:
            raise ValueError(
                f"Name 1 to {max_words} words, and discount by less than 1."
            )
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast vocabulary: the most frequent words in id order, and counts for all words."""

    named: pa.Array
    counts: IdCounts
    smoothing: float
    smoothed_tokens: float

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        return (self.counts.take(ids) + self.smoothing) / self.smoothed_tokens


@dataclass(frozen=True)
class TrigramModel:
    """A trigram language model stored in ``folder``."""

    folder: str
    settings: ModelSettings
    # ``word``, ``count`` and ``id`` of every training word.
    word_counts: DataFrame
    vocabulary: Broadcast[Vocabulary]
    tokens: int

    def router(self) -> ShardRouter:
        """Return a shard router that is small enough to serialise with every task."""
        folder = self.folder
        vocabulary = self.vocabulary
        shard_size = self.settings.tokens_per_shard
        return ShardRouter(
            lambda: ShardLayout(folder, vocabulary.value.counts, shard_size),
            self.settings.fan_out,
        )


def train_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    folder: str | None = None,
) -> TrigramModel:
    """Train a model on every row's ``text``, including duplicates. Null texts count as empty.

    The model is saved to ``folder``, a new directory on shared storage. If omitted, the model lasts
    only for the application's lifetime. A model trained on no rows gives every token probability 1.
    """
    texts_df = docs.select(lit(None).cast("bigint").alias("doc_id"), "text")
    model = _fit_vocabulary(texts_df, settings, folder)
    with scratch_scope():
        _fit_ngrams(_encode_documents(texts_df, model), model)
    return model


def train_and_score(
    train_df: DataFrame,
    held_out_df: DataFrame,
    settings: ModelSettings = ModelSettings(),
    folder: str | None = None,
) -> tuple[TrigramModel, DataFrame]:
    """Train a model on ``train_df``, then score both ``train_df`` and ``held_out_df``.

    Results and edge cases match ``train_model`` followed by ``score_documents``, but the training
    texts are encoded to word ids only once.
    """
    model = _fit_vocabulary(train_df.select("text"), settings, folder)
    encoded_train_df = _encode_documents(train_df, model)
    _fit_ngrams(encoded_train_df, model)
    return model, _score_encoded(
        encoded_train_df.unionByName(_encode_documents(held_out_df, model)), model
    )


def load_model(spark: SparkSession, folder: str) -> TrigramModel:
    """Load the model that ``train_model`` saved to ``folder``."""
    fs = HadoopFileSystem(spark, folder)
    settings = ModelSettings(**json.loads(fs.read_text(f"{folder}/settings.json")))
    return _model_from_word_counts(spark, fs.qualified(folder), settings)


def score_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the text's log10 probability, ``base_score`` is its unigram-only equivalent, and
    ``n_known`` counts the tokens seen in training. A null or empty text is a single end token. Rows
    with duplicate or null ids are scored as separate texts and summed into one row per id.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _score_encoded(_encode_documents(docs, model), model)


def _fit_vocabulary(
    texts_df: DataFrame, settings: ModelSettings, folder: str | None
) -> TrigramModel:
    """Build the vocabulary and return a model whose n-grams are not yet fitted."""
    spark = texts_df.sparkSession
    fs = HadoopFileSystem(spark, folder := folder or scratch_folder(spark, "trigrams"))
    with scratch_scope():
        _write_vocabulary(texts_df, folder)
    return _model_from_word_counts(spark, fs.qualified(folder), settings)


def _fit_ngrams(encoded: DataFrame, model: TrigramModel) -> None:
    with scratch_scope():
        _write_tries(_count_ngrams(encoded, model), model)
    # Write the settings last so that a partially trained model cannot be loaded.
    fs = HadoopFileSystem(encoded.sparkSession, model.folder)
    fs.create_text(f"{model.folder}/settings.json", json.dumps(asdict(model.settings)))


def _score_encoded(encoded: DataFrame, model: TrigramModel) -> DataFrame:
    terms_df = _compute_unigram_terms(encoded, model)
    for wave_df in _split_into_waves(encoded, "chunk", _SCORING_WAVES):
        terms_df = terms_df.unionByName(
            store(_compute_context_gains(wave_df, model), "gains"), True
        )
    score = least(col("base_score") + col("gain"), lit(0.0))
    return _sum_by_document(terms_df).withColumn("score", score).drop("gain")


def _write_vocabulary(texts_df: DataFrame, folder: str) -> None:
    """Count words, assign ids by descending frequency, and write the result to Parquet."""
    counts_df = texts_df.mapInArrow(_count_words, "word string, count bigint")
    counts_df = store(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    is_end = col("word") == _END_WORD
    words_df = counts_df.filter(~is_end).withColumn("rarity", -col("count"))
    ranked_df = number_rows(words_df, [], ["rarity", "word"], "rank").select(
        "word", "count", (col("rank") + (FIRST_WORD - 1)).alias("id")
    )
    end_token_df = counts_df.filter(is_end).withColumn("id", lit(END))
    with shuffle_files_dropped(texts_df.sparkSession):
        ranked_df.unionByName(end_token_df).write.parquet(f"{folder}/words")


def _model_from_word_counts(
    spark: SparkSession, folder: str, settings: ModelSettings
) -> TrigramModel:
    words_df = spark.read.parquet(f"{folder}/words")
    count_runs = words_df.groupBy("count", col("id") == END).agg(
        count("*").alias("ids"), F.min("id")
    )
    count_runs = count_runs.toArrow().sort_by("min(id)")
    counts = count_runs["count"].to_numpy()
    run_lengths = count_runs["ids"].to_numpy()
    total_tokens = int(counts @ run_lengths)
    vocab_size = int(run_lengths.sum())
    if FIRST_WORD + vocab_size > ID_MASK:
        raise ValueError(
            f"The keys of the n-grams cannot tell {vocab_size} words apart."
        )

    # The end token has the lowest id in the table, so it is the first run.
    special_counts = np.zeros(FIRST_WORD, np.int64)
    special_counts[[BEGIN, END]] = counts[:1].sum()
    id_counts = IdCounts.of(
        np.append(special_counts, counts[1:]),
        np.append(np.ones_like(special_counts), run_lengths[1:]),
    )
    top_words = words_df.filter(
        col("id").between(FIRST_WORD, FIRST_WORD + settings.named_words - 1)
    )
    top_words = (
        top_words.select("word", "id").toArrow().sort_by("id")["word"].combine_chunks()
    )
    smoothed_tokens = total_tokens + settings.smoothing * (vocab_size + 1)
    vocabulary = Vocabulary(top_words, id_counts, settings.smoothing, smoothed_tokens)
    return TrigramModel(
        folder,
        settings,
        words_df,
        spark.sparkContext.broadcast(vocabulary),
        total_tokens,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 * _CHUNK_BYTES):
        words, codes, _ = dictionary_encode_words(chunk["text"])
        counts = np.append(np.bincount(codes), chunk.num_rows)
        words = pa.concat_arrays([words, pa.array([_END_WORD], words.type)])
        yield pa.record_batch({"word": words, "count": counts})


@materialises_result("word-ids")
def _encode_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Encode documents as one row per chunk, with the ids of non-broadcast words in ``found``.

    Those words are deduplicated within each chunk to avoid hot keys in the join.
    """
    vocabulary = model.vocabulary
    first_rare_id = FIRST_WORD + len(model.vocabulary.value.named)

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, (dictionary, indices, offsets), vocab_indices in _lookup_chunk_words(
            batches, vocabulary.value
        ):
            codes = vocab_indices.fill_null(-1).to_numpy().astype(np.int64) + FIRST_WORD
            rare_indices = np.flatnonzero(codes < FIRST_WORD)
            codes[rare_indices] = first_rare_id + np.arange(len(rare_indices))
            yield pa.record_batch(
                {
                    "doc_ids": list_array(
                        chunk["doc_id"], lengths_to_offsets([chunk.num_rows])
                    ),
                    "lengths": list_array(
                        np.diff(offsets), lengths_to_offsets([chunk.num_rows])
                    ),
                    "codes": [pack_numbers(codes[indices][None])],
                    "rare": list_array(
                        dictionary.take(rare_indices),
                        lengths_to_offsets([len(rare_indices)]),
                    ),
                }
            )

    # Materialise so that both sides of the join see the same generated chunk ids.
    chunks_df = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_chunks, _CHUNK_SCHEMA
    )
    chunks_df = store(
        chunks_df.withColumn("chunk", monotonically_increasing_id()), "word-codes"
    )
    position_and_id = shiftleft(col("place").cast("bigint"), ID_BITS) + col("id")
    rare_ids_df = (
        chunks_df.select("chunk", posexplode("rare").alias("place", "word"))
        .join(
            model.word_counts.filter(col("id") >= first_rare_id).hint("shuffle_hash"),
            "word",
        )
        .groupBy("chunk")
        .agg(collect_list(position_and_id).alias("found"))
    )
    return chunks_df.drop("rare").join(rare_ids_df, "chunk", "left")


def _lookup_chunk_words(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Yield each chunk, its dictionary encoding, and each distinct word's index in the broadcast.

    Arrow rehashes all broadcast words on every lookup, so several chunks are looked up together.
    """
    encoded_chunks = (
        (chunk, dictionary_encode_words(chunk["text"]))
        for chunk in iter_chunks(batches, _CHUNK_BYTES)
    )
    while group := list(islice(encoded_chunks, _CHUNKS_PER_SEARCH)):
        dictionaries = [encoding[0] for _, encoding in group]
        vocab_indices = pc.index_in(pa.concat_arrays(dictionaries), vocabulary.named)
        for (chunk, encoding), (start, end) in zip(
            group, pairwise(lengths_to_offsets([*map(len, dictionaries)]))
        ):
            yield chunk, encoding, vocab_indices[start:end]


def _iter_encoded_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Yield the document ids, word ids and per-document word offsets of each encoded chunk."""
    first_rare_id = FIRST_WORD + len(vocabulary.named)
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = batch.slice(row, 1)
            offsets = lengths_to_offsets(chunk["lengths"].flatten())
            packed_rare_ids = chunk["found"].flatten().to_numpy()
            (codes,) = unpack_numbers(chunk["codes"][0].as_py(), 1, offsets[-1])
            code_to_id = np.arange(codes.max(initial=0) + 1)
            code_to_id[first_rare_id:] = UNSEEN
            code_to_id[first_rare_id + (packed_rare_ids >> ID_BITS)] = (
                packed_rare_ids & ID_MASK
            )
            yield chunk["doc_ids"].flatten(), code_to_id[codes], offsets


def _iter_shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each shard in a sorted partition with its keys and their summed counts."""
    for shard, parcels in groupby(unpack_parcels(batches), itemgetter(0)):
        yield shard, *sum_counts_by_key(payload for _, payload in parcels)


@materialises_result("ngram-counts")
def _count_ngrams(encoded: DataFrame, model: TrigramModel) -> DataFrame:
    """Count trigrams per chunk, sum them per salt, and return trigram and bigram count parcels."""
    vocabulary = model.vocabulary
    router = model.router()

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, offsets in _iter_encoded_chunks(batches, vocabulary.value):
            keys = trigram_keys(ids, offsets)
            yield router.cut(*sum_counts_by_key([(keys, np.ones_like(keys[1]))]))

    def combine_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in _iter_shard_counts(batches):
            yield build_parcels(router.layout(), keys, counts)
            yield build_parcels(
                router.layout(), *sum_counts_by_key([(bigram_keys(keys), counts)])
            )

    partial_counts_df = router.deliver(
        encoded.mapInArrow(count_trigrams, PARCEL_SCHEMA)
    )
    return partial_counts_df.mapInArrow(combine_counts, PARCEL_SCHEMA)


def _write_tries(counts_df: DataFrame, model: TrigramModel) -> None:
    router = model.router()
    discount = model.settings.discount

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _iter_shard_counts(batches):
            router.layout().write(shard, keys, counts, discount)
            yield pa.record_batch({"shard": [shard]})

    # Write a file for every shard so that a missing file is an error rather than an empty shard.
    empty_fields = {"salt": 0, "size": 0, "keys": pack(*sum_counts_by_key([]))}
    placeholders_df = counts_df.sparkSession.range(len(router.layout())).select(
        col("id").alias("shard"),
        *(lit(value).alias(name) for name, value in empty_fields.items()),
    )
    for wave_df in _split_into_waves(
        counts_df.select(*placeholders_df.columns).union(placeholders_df),
        "shard",
        _TRIE_WAVES,
    ):
        store(
            router.by_shard(wave_df).mapInArrow(write_shards, "shard bigint"), "shards"
        )


def _split_into_waves(df: DataFrame, key: str, num_waves: int) -> Iterator[DataFrame]:
    return (
        df.filter(pmod(xxhash64(key), num_waves) == wave) for wave in range(num_waves)
    )


def _compute_unigram_terms(encoded: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute token counts and unigram scores as partial rows to be summed by ``doc_id``."""
    vocabulary = model.vocabulary

    def score_unigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary.value
        is_end_known = vocab.counts.take(END) > 0
        end_log_prob = np.log10(vocab.unigrams(END))
        top_log_probs = np.log10(
            vocab.unigrams(np.arange(FIRST_WORD + len(vocab.named)))
        )
        for doc_ids, ids, offsets in _iter_encoded_chunks(batches, vocab):
            log_probs = top_log_probs.take(ids, mode="clip")
            rare_indices = np.flatnonzero(ids >= len(top_log_probs))
            log_probs[rare_indices] = np.log10(vocab.unigrams(ids[rare_indices]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(offsets) + 1,
                    "n_known": segment_sums(ids != UNSEEN, offsets) + is_end_known,
                    "base_score": segment_sums(log_probs, offsets, np.float64)
                    + end_log_prob,
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    return encoded.mapInArrow(score_unigrams, schema)


def _compute_context_gains(encoded: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute partial sums of ``gain``, a text's log10 ratio of trigram to unigram probability."""
    vocabulary = model.vocabulary
    router = model.router()

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in _iter_encoded_chunks(batches, vocabulary.value):
            keys, order = sort_keys(trigram_keys(ids, offsets))
            doc_indices = np.repeat(np.arange(len(doc_ids)), np.diff(offsets) + 1)[
                order
            ]
            yield router.cut(keys, doc_indices, doc_ids)

    def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _lookup_gains(bundle, router.layout(), vocabulary.value)
            for bundle in split_into_bundles(batches)
        )

    def aggregate_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name].flatten() for name in ("doc_ids", "gains")]
            gains = pa.table(columns, ["doc_id", "gain"])
            sums = gains.group_by("doc_id", use_threads=False).aggregate(
                [("gain", "sum")]
            )
            yield from sums.rename_columns({"gain_sum": "gain"}).to_batches()

    # Shuffle results back as parcels too, to avoid one row per document per queried shard.
    return (
        router.deliver(encoded.mapInArrow(build_requests, PARCEL_SCHEMA))
        .mapInArrow(
            query_shards, "chunk bigint, doc_ids array<bigint>, gains array<double>"
        )
        .repartition("chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(aggregate_gains, "doc_id bigint, gain double")
    )


def _lookup_gains(
    parcels: pa.RecordBatch, shards: ShardLayout, vocabulary: Vocabulary
) -> pa.RecordBatch:
    (keys, doc_indices), doc_offsets = unpack_bundle(parcels), lengths_to_offsets(
        get_list_lengths(parcels["doc_ids"])
    )
    trigrams, trigram_indices = distinct_keys(keys)
    bigrams, bigram_indices = distinct_keys(bigram_keys(trigrams))
    unigram_probs = vocabulary.unigrams(bigrams[1])
    bigram_probs = shards.interpolate(bigrams, unigram_probs)[bigram_indices]
    gains = np.log10(
        shards.interpolate(trigrams, bigram_probs) / unigram_probs[bigram_indices]
    )
    gains = np.bincount(doc_indices, gains[trigram_indices], doc_offsets[-1])
    return parcels.select(["chunk", "doc_ids"]).append_column(
        "gains", list_array(gains, doc_offsets)
    )


def _sum_by_document(terms_df: DataFrame) -> DataFrame:
    metric_cols = (name for name in terms_df.columns if name != "doc_id")
    return terms_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
