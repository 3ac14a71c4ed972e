"""A quality classifier using histogram gradient-boosted trees with text statistics as features.

Scores depend only on the text. Scoring is map-only, with no shuffle, and the model is a few small
arrays serialized with each task.

Edge cases: a null text is scored as an empty string. Labels other than 0 and 1, and labels with no
matching document, are ignored. Training rows are deduplicated, and a document with both labels
counts once per label. With no labelled rows, every text scores 0.9. An existing column with the
output name is overwritten; all others pass through. Texts are never truncated, and empty input
gives an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trawline.cluster.scratch import materialize, temporary_tables
from trawline.llm.batches import to_list_array, apply_arrow_udf, whole_text
from trawline.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from trawline.llm.joins import hash_sample, join_by_id
from trawline.llm.text_statistics import STATISTICS, compute_text_statistics


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a quality classifier on a hash sample of at most `max_rows` labelled documents.

    Sampling uses only the ids. Features are computed on the executors, so the texts are never
    collected to the driver.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)
        )

    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        texts.select("id"), "id", "left_semi"
    )
    spark = docs.sparkSession
    with temporary_tables(spark):
        sample = materialize(
            hash_sample(materialize(valid_labels.distinct()), max_rows, "id")
        )
        features = apply_arrow_udf(
            spark, extract_features, pa.list_(pa.float64()), whole_text("text")
        )
        train_df = join_by_id(texts, sample, "id").select(
            "id", "label", features.alias("row")
        )
        train_table = (
            train_df.distinct().orderBy("id", "label", "row").limit(max_rows).toArrow()
        )
    feature_values = train_table["row"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        feature_values.reshape(-1, len(STATISTICS)),
        train_table["label"].to_numpy(),
        boosting,
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add the `output` column with the predicted probability that each text has label 1."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(compute_text_statistics(texts)))

    scores = apply_arrow_udf(
        docs.sparkSession, score_batch, pa.float64(), whole_text(text_column)
    )
    return docs.withColumn(output, scores)
