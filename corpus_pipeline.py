"""Pipeline that turns a directory of raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage reads the previous stage's materialized output, so losing an executor only recomputes
part of one stage. Every stage except the last preserves the `documents` schema.

Edge cases: every stage processes text of any length without truncation, treats null text as empty,
passes extra columns through, and returns an empty table for empty input. Score thresholds are
inclusive. Deduplication keeps the smallest id among exact or near duplicates, and the smallest
text among rows that share an id. The last stage overwrites any existing `token_ids`, `n_tokens`
or `decoded_sha256` columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import new_folder, temporary_tables
from trawline.cluster.storage import Location
from trawline.llm import bpe, queries
from trawline.llm.jaccard import drop_near_duplicates
from trawline.llm.joins import unique_column_name
from trawline.llm.mixing import SourceMix
from trawline.llm.quality import score_quality
from trawline.llm.secret_scan import scan_secrets
from trawline.llm.tables import read_table
from trawline.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels. Keep all rows if unlabelled."""
    docs, score_col = repartition_if_needed(docs, "doc_id"), unique_column_name(
        docs, "score"
    )
    scored_df = score_quality(
        docs, queries.train_quality_model(docs, sf_dir), output=score_col
    )
    return scored_df.filter(col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document. Documents without secrets pass through unchanged."""
    scan_col = unique_column_name(docs, "secrets")
    model = queries.secret_model(spark, sf_dir)
    scanned_df = scan_secrets(
        repartition_if_needed(docs, "doc_id"),
        model,
        path_column="source",
        output=scan_col,
    )
    masked_text = col(scan_col)["masked"]
    has_secrets = size(col(scan_col)["findings"]) > 0
    n_chars = when(has_secrets, length(masked_text)).otherwise(col("n_chars"))
    return scanned_df.withColumns({"text": masked_text, "n_chars": n_chars}).drop(
        scan_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, keeping the total word count. Upsampling produces duplicate rows."""
    return SourceMix(docs, queries.SOURCE_WEIGHTS).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, token count and the decoded text's SHA-256."""
    codec = bpe.Codec.from_file(queries.TOKENIZER_FILE)
    encoded_col = unique_column_name(docs, "coded")
    token_ids = col(encoded_col)["token_ids"]
    decoded_text = col(encoded_col)["decoded"]
    columns = {
        "token_ids": token_ids,
        "n_tokens": size(token_ids).cast("long"),
        "decoded_sha256": sha2(decoded_text, 256),
    }
    encoded_df = bpe.encode_and_decode(
        repartition_if_needed(docs, "doc_id"), codec, output=encoded_col
    )
    return encoded_df.withColumns(columns).drop("text", encoded_col)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting intermediate outputs."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        if previous_dir:
            Location(spark, previous_dir).remove()
        docs = spark.read.parquet(stage_dir)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(session_builder().getOrCreate(), corpus).write.parquet(output)
