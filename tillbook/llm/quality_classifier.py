"""Score document quality with a conditional random field that labels each line good or bad.

A line's label depends on its own features and on its neighbours' features and labels, so an
isolated outlier in good prose is tolerated while a run of low-quality lines is not. A document's
score is the expected fraction of its characters that belong to good lines.

Lines inherit their document's label. Training sequences concatenate line spans from several
documents, so that the model also sees transitions between good and bad lines.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillbook.llm import crf
from tillbook.llm.arrays import (
    iter_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.line_features import (
    FEATURES,
    extract_line_features,
    compute_weighted_sums,
    add_neighbour_features,
)

_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters. Only the sample's features are collected to the driver."""

    max_documents: int = 5000
    # Longer documents contribute this many consecutive lines, at an offset set by the text's hash.
    max_lines_per_document: int = 16
    chain_lines: int = 32
    penalty: float = 1.0
    steps: int = 80


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on the ``text`` of documents whose ``quality`` is 0 or 1, and return the weights.

    Other label values and labels with no matching document are ignored. If an id has several
    labels, the lowest is used. Documents are deduplicated by id. With no labelled documents, all
    weights are zero and every score is 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_documents)
    )

    def sample_line_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            features, _, counts = extract_line_features(chunk["text"])
            sample_sizes = np.minimum(counts, config.max_lines_per_document)
            starts = lengths_to_offsets(counts)[:-1] + chunk["draw"].to_numpy() % (
                counts - sample_sizes + 1
            )
            lines = features[concat_ranges(starts, sample_sizes)].ravel()
            lines = list_array(lines, lengths_to_offsets(sample_sizes) * len(FEATURES))
            yield chunk.select(["draw", "quality"]).append_column("lines", lines)

    training_table = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(xxhash64("text").alias("draw"), "quality", "text")
        .mapInArrow(
            sample_line_features, "draw bigint, quality int, lines array<float>"
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("quality", "ascending")])
    )
    lines = training_table["lines"].combine_chunks()
    features = lines.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_counts = lines.value_lengths().to_numpy() // len(FEATURES)
    line_labels = np.repeat(training_table["quality"].to_numpy(), line_counts)
    chain_lengths = np.bincount(np.arange(len(features)) // config.chain_lines)
    features = add_neighbour_features(features, chain_lengths)
    return crf.fit(features, line_labels, chain_lengths, config.penalty, config.steps)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and per-line probability of being good.

    Scores depend only on ``text``. Each line is weighted by its length plus one for the line
    ending, so null or empty text scores the same as one blank line. Long texts are not truncated.
    Null and duplicate ids are passed through, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            features, line_lengths, line_counts = extract_line_features(chunk["text"])
            line_scores = crf.compute_marginals(
                compute_weighted_sums(features, line_counts, feature_weights),
                line_counts,
                transition_weights,
            )
            offsets = lengths_to_offsets(line_counts)
            line_weights = line_lengths + 1
            expected_good_chars = segment_sums(
                line_scores * line_weights, offsets, np.float64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": expected_good_chars / segment_sums(line_weights, offsets),
                    "line_scores": list_array(line_scores, offsets),
                }
            )

    feature_weights, transition_weights = crf.split_weights(weights)
    schema = "doc_id bigint, score double, line_scores array<double>"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, schema
    )
