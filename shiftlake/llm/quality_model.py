"""Score text quality with boosted trees trained on the statistics of labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.boosting import Boosting, Forest
from shiftlake.llm.corpus import sample_labelled_texts, sanitize_text
from shiftlake.llm.tasks import add_columns, share
from shiftlake.llm.text_statistics import CHARACTER_KINDS, features
from shiftlake.llm.words import character_table

MAX_TRAINING_ROWS = 100_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Train boosted trees on up to ``max_training_rows`` texts from ``sample_labelled_texts``.

    Features are computed on the executors, and only the feature vectors (about 100 bytes per text)
    are collected to the driver. Without usable labels, the model scores every text 0.5.
    """
    char_table = character_table(*CHARACTER_KINDS.values())
    num_features = features(pa.array([""]), char_table).shape[1]

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        values = features(texts, char_table).ravel()
        return {
            "features": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * num_features, values
            )
        }

    sample = sample_labelled_texts(docs, labels, label_col, max_training_rows)
    featurized = add_columns(
        sample, F.col("text"), extract_features, "features array<float>"
    )
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    training_data = deduplicated.toArrow().sort_by("doc_id")
    feature_matrix = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return boosting.fit(feature_matrix, training_data["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, using only the text.

    Null texts are treated as empty, long texts are not truncated, and identical texts get the same
    score. Returns one row per input row, including duplicates and rows without an id, so empty
    input gives empty output. An existing ``score`` column is overwritten.
    """
    shared_state = share(
        docs.sparkSession, (model, character_table(*CHARACTER_KINDS.values()))
    )

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        forest, char_table = shared_state.value
        return {"score": forest.probabilities(features(texts, char_table))}

    return add_columns(docs, sanitize_text(), score_batch, "score double")
