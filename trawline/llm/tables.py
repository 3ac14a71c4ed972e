"""Schemas and read helpers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # quality = 1 means high quality and toxic = 1 means toxic. Not every document has labels.
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    # Optional: findings from previous secret scans, reviewed as true (1) or false (0) positives.
    "secret_findings": "path string, before string, value string, after string, label int",
}


def get_table_path(corpus_dir: str, table_name: str) -> str:
    """Return the table's Parquet path within the corpus directory."""
    return f"{corpus_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the columns declared in `SCHEMAS`, keeping their stored types."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return spark.read.parquet(get_table_path(corpus_dir, table_name)).select(columns)
