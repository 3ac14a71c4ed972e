"""Queries that run each operator on the full tables of a corpus folder and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
)

from trawline.cluster.parallel import repartition_if_needed
from trawline.cluster.scratch import materialize, materialize_with_cleanup, new_folder
from trawline.cluster.storage import Location
from trawline.llm import bpe
from trawline.llm.boosting import BoostedTrees
from trawline.llm.chat import messages_to_events, format_chats
from trawline.llm.chat_audit import compute_chat_digests
from trawline.llm.divergence import SourceDivergence
from trawline.llm.embedding_dedup import cluster_embeddings
from trawline.llm.jaccard import JaccardJoin
from trawline.llm.license_texts import FAMILY_NAMES
from trawline.llm.licenses import scan_licenses
from trawline.llm.mixing import SourceMix, word_count
from trawline.llm.neighbours import NeighbourIndex
from trawline.llm.quality import fit_quality_model, score_quality
from trawline.llm.random_forest import RandomForest
from trawline.llm.repair import repair_conversations
from trawline.llm.repair_report import build_repair_report
from trawline.llm.secret_examples import generate_synthetic_findings
from trawline.llm.secret_scan import fit_secret_model, scan_secrets
from trawline.llm.sharding import shuffle_into_shards
from trawline.llm.tables import read_table, get_table_path
from trawline.llm.warc import read_warc, write_warc

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
RECORD_HEADER_BYTES = 8


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    codec = bpe.Codec.from_file(tokenizer)
    tokenized = bpe.encode_and_decode(_read_documents(spark, folder), codec).select(
        "doc_id", "coded.*"
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return materialize_with_cleanup(
        spark, lambda: NeighbourIndex(vectors).search(queries, k=5)
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence `labels` and a confidence `score`.

    The score is 1 - 1/n, where n is the most words matched in any one template, or 0 with no match.
    A two-word name, which can occur in prose by chance, scores 0.5, and a full notice nearly 1.
    The base columns count and locate only the plain names of the common licence families.
    """
    spans = col("licenses.spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(FAMILY_NAMES))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(1 - 1 / array_max(spans["n_matched"]), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes (`taken`) to a corpus-sized mix."""
    size = word_count("text").alias("size")
    sampled_words = (col("size") * col("copies")).alias("taken")

    def build_mix() -> DataFrame:
        doc_sizes = materialize(
            _read_documents(spark, folder).select("doc_id", "source", size)
        )
        mix = SourceMix(doc_sizes, SOURCE_WEIGHTS, size=col("size")).draw()
        return mix.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    return materialize_with_cleanup(spark, build_mix)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate embeddings within each label, at a cosine similarity threshold of 0.93.

    The result has each embedding's link count and whether it is `kept`, along with the
    `link_recall` measured for its label and the `beam` that achieved it.
    """
    vectors = read_table(spark, folder, "embeddings")
    clusters = materialize_with_cleanup(
        spark,
        lambda: cluster_embeddings(vectors, 0.93, within=["label"], with_audit=True),
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters.select(
        "vec_id", "n_links", "component_id", is_representative, "link_recall", "beam"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was `held_out` of training."""
    docs = _read_documents(spark, folder)
    return score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of secrets in each document and the SHA-256 of its masked text."""
    model = secret_model(spark, folder)
    return scan_secrets(
        _read_documents(spark, folder), model, path_column="source"
    ).select(
        "doc_id",
        "secrets.n_candidates",
        F.size("secrets.findings").cast("long").alias("n_secrets"),
        "secrets.findings",
        sha2("secrets.masked", 256).alias("masked_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `output` (default: the shared folder) and list the records."""
    output = output or new_folder(spark, "archive")
    write_warc(read_table(spark, folder, "pages"), output)
    return read_warc(spark, output, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by 3-word shingles, at a Jaccard threshold of 0.9."""
    docs = read_table(spark, folder, "documents")
    return materialize_with_cleanup(
        spark, lambda: JaccardJoin(docs, n=3, threshold=0.9).groups()
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each stored conversation for training and return its digests."""
    messages = read_table(spark, folder, "conversations")
    return materialize_with_cleanup(
        spark, lambda: compute_chat_digests(format_chats(messages_to_events(messages)))
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairwise source divergence within each language and the most overrepresented terms."""
    docs = _read_documents(spark, folder)
    return materialize_with_cleanup(
        spark, lambda: SourceDivergence(docs, min_documents=3).report(top=200)
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored conversation's errors and the minimum-cost edits that repair it."""
    messages = read_table(spark, folder, "conversations")
    return materialize_with_cleanup(
        spark, lambda: build_repair_report(repair_conversations(messages))
    )


def shard_slots(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum after a uniform shuffle.

    The sharding strategy (`law`) is `rows`: shard row counts differ by at most one. This strategy
    has no stable assignment when a shard is added, so `grown_shard` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("long") + RECORD_HEADER_BYTES
    docs = _read_documents(spark, folder).select("doc_id", size, crc32(text_bytes))
    records = docs.toDF("doc_id", "size", "text_crc32").withColumn("law", lit("rows"))
    slots = materialize_with_cleanup(
        spark, lambda: shuffle_into_shards(records, shards)
    )
    return slots.withColumn("grown_shard", lit(None).cast("int"))


def train_quality_model(docs: DataFrame, folder: str) -> BoostedTrees:
    """Train a model on the folder's quality labels, holding out a quarter for testing."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def secret_model(spark: SparkSession, folder: str) -> RandomForest:
    """Train a secret classifier on synthetic findings plus any findings stored in the folder."""
    findings = generate_synthetic_findings(spark)
    if Location(spark, get_table_path(folder, "secret_findings")).exists():
        findings = findings.unionByName(read_table(spark, folder, "secret_findings"))
    return fit_secret_model(findings)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, folder, "documents"), "doc_id")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
