"""Convert raw documents into packed training sequences.

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR [--work CHECKPOINT_DIR]

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve their input columns. Cheap filters run first. Secrets are redacted after repeated
passages are removed, because joining the remaining text can form a new secret.

Every stage handles texts of any length without truncation, returns an empty DataFrame for empty
input, and tolerates extra columns regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook import build_session
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import assemble_sequences, pack_pieces
from tillbook.llm.quality_rules import filter_by_quality
from tillbook.llm.queries import SEQUENCE_TOKENS, document_pieces
from tillbook.llm.repeated_passages import remove_repeats
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.stages import run_stages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical of their language.

    Null and empty texts count as too short. A null language is inferred. Rows with null ids and
    duplicate rows are evaluated like any others.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster with at least 80% five-word shingle similarity.

    Null texts and texts without words never match and are kept, as are rows with a null id. Rows
    that share an id are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence.

    Documents left empty are dropped, while null and already empty texts pass through unchanged.
    See ``find_repeats`` for how null and duplicate ids are ordered.
    """
    return remove_repeats(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and private keys. Keeps all rows, even duplicates, and preserves nulls."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields one end token. Rows with null or duplicate ids get their own chunks.
    """
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as the next input.

    With a ``work_dir``, an interrupted run resumes after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--work", help="a shared folder that keeps each finished stage")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.input, args.work)).write.parquet(args.output)


if __name__ == "__main__":
    main()
