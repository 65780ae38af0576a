"""Run the operators on a directory of tables, reducing large outputs to hashes.

The directory contains ``documents``, ``labels``, ``conversations``, ``embeddings`` and
``benchmark`` as Parquet. Vocabulary files are read from ``tokenizer_dir``, falling back to the
``TOKENIZER_DIR`` environment variable. The ``sql`` directory has reference implementations of some
queries for the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillbook.llm.byte_bpe import encode_documents, load_ranks
from tillbook.llm.chat_snapshots import format_chats
from tillbook.llm.collocations import mine_collocations
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language_model import train_and_score
from tillbook.llm.manifest import build_manifest, verify_documents
from tillbook.llm.merkle_trees import sibling_digests
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.nearest_neighbours import build_index, search
from tillbook.llm.packing import split_into_pieces, pack_pieces
from tillbook.llm.quality_classifier import score_quality, train_classifier
from tillbook.llm.quality_rules import evaluate_documents
from tillbook.llm.repeated_passages import compute_repeat_removals
from tillbook.llm.secret_scan import BASE_KINDS, scan_documents
from tillbook.llm.signatures import SimilarityConfig

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and language checks."""
    return evaluate_documents(read_table(spark, input_dir, "documents"))


def chat_formatting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render every conversation that is not a snapshot of a longer one."""
    return format_chats(read_table(spark, input_dir, "conversations"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have at least 80% similarity."""
    docs = read_table(spark, input_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove each 100-byte substring that has an earlier occurrence, and hash the remainder."""
    return compute_repeat_removals(
        read_table(spark, input_dir, "documents"), min_bytes=100
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(0, of=10)
    model, scores = train_and_score(docs.filter(~held_out), docs.filter(held_out))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list each document's secrets, and hash the spans detected by pattern alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_documents(
        read_table(spark, input_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_fit_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into sequences, replacing their token ids with a checksum."""
    pieces = document_pieces(read_table(spark, input_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces using the packing vocabulary and add an ``ids_crc32`` checksum."""
    vocabulary_path = _vocabulary_file(tokenizer_dir, PACKING_VOCABULARY)
    pieces = split_into_pieces(docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector with an id divisible by 20, except itself."""
    vectors = read_table(spark, input_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a line classifier trained with a third of the labels held out."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(1, of=3)
    weights = train_classifier(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded bytes."""
    tokenizer = load_ranks(_vocabulary_file(tokenizer_dir, BYTE_VOCABULARY))
    docs = read_table(spark, input_dir, "documents")
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top 2,000 two- and three-word collocations for each language."""
    return mine_collocations(read_table(spark, input_dir, "documents")).drop(
        "path_words"
    )


def verify_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and verify a copy against it, hashing each Merkle proof."""
    return verify_documents(build_manifest(docs), copied_docs).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(array_join(sibling_digests(col("proof")), ""), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark 10-gram or an entire shorter item."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC32 modulo ``of`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _vocabulary_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
