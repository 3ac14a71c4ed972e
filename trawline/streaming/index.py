"""Incremental search index updates from a stream of responses."""

from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    isnull,
    lit,
    transform,
)

from trawline.cluster.scratch import materialize, new_folder
from trawline.cluster.storage import Location
from trawline.functions.arrays import make_struct
from trawline.functions.languages import language_code
from trawline.functions.responses import is_page
from trawline.operators.discovery import build_fetch_events
from trawline.operators.documents import CorpusModels
from trawline.operators.index import choose_drafts
from trawline.operators.keywords import document_frequencies, scoring_frequencies
from trawline.operators.languages import (
    LanguageDetector,
    label_by_declared_language,
    trigram_counts,
)
from trawline.operators.selection import with_row_position
from trawline.plans.index import (
    DraftBatch,
    RecordBuilder,
    get_or_create_index,
    get_latest_fetch_ids,
)
from trawline.plans.steps import (
    MODEL_TABLES,
    load_or_fit_corpus_models,
    load_or_publish_model,
)
from trawline.settings import PAGE_LIMITS, Settings
from trawline.sources.inputs import Source
from trawline.sources.outputs import Output
from trawline.sources.schemas import get_columns
from trawline.streaming.feeds import Feed, create_stream_output

# Version tag for models fitted on a complete feed.
_WHOLE_FEED = "whole_feed"
# Predicate pushdown skips whole Parquet pages, but a default 20,000-row page can span a draft file.
_SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


class LiveIndex:
    """Maintains the output's `search_index` table. Each batch writes only its own records.

    Keyword extraction and language detection use the models provided by the source. Missing models
    are fitted on the initial index and the feed. If the feed has ended, they are fitted once on all
    of it, so records do not depend on batch boundaries. Otherwise each batch's counts are added to
    the model table, and a refetched page counts as an additional document.

    Pages and renderings parsed to fit models on a complete feed are cached and reused by its
    batches until `close` is called.
    """

    def __init__(
        self, source: Source | str, output: Output, settings: Settings, feed: Feed
    ) -> None:
        self._builder = RecordBuilder(source, output, settings)
        self._table = get_or_create_index(source, output)
        self._source = source
        self._output = output
        self._extraction = settings.extraction
        self._feed, self._fixed_models = feed, None
        self._drafted = None
        self._kept_folder = new_folder(output.spark, "drafts")
        self._learned = [
            name for name in MODEL_TABLES if name not in Source.of(source).tables
        ]

    def add(
        self, responses: DataFrame, tag: str, response_metadata: DataFrame | None = None
    ) -> None:
        """Upsert a batch's pages into the index by URL, unless the existing record is newer.

        If given, `response_metadata` is used to select the pages. It holds the same responses but
        may omit their bodies.
        """
        if self._table.has(tag):
            return
        if self._feed.has_ended and self._drafted is None and not self._is_fitted():
            self._drafted = self._draft_feed()
        is_incremental = self._learned and not self._feed.has_ended
        fit_models = (
            partial(self._growing_models, tag=tag)
            if is_incremental
            else self._final_models
        )
        latest_fetch_ids = get_latest_fetch_ids(
            responses if response_metadata is None else response_metadata
        )
        self._builder.upsert(
            self._table, responses, latest_fetch_ids, tag, fit_models, self._drafted
        )

    def close(self) -> None:
        """Delete the temporary tables cached for later batches."""
        self._drafted = self._fixed_models = None
        Location(self._output.spark, self._kept_folder).remove()

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary Parquet table that is deleted by `close`."""
        path = f"{self._kept_folder}/{name}"
        df.write.options(**_SMALL_PARQUET_PAGE_OPTIONS).parquet(path)
        return self._output.spark.read.schema(df.schema).parquet(path)

    def _is_fitted(self) -> bool:
        return all(self._output.table(name).has(_WHOLE_FEED) for name in self._learned)

    def _draft_feed(self) -> DraftBatch:
        """Cache a draft of each URL's latest page, sorted by `fetch_id` for data skipping."""
        responses = self._feed.arrived()
        versions = self._builder.versions(responses, get_latest_fetch_ids(responses))
        # Materialize first so no task holds memory for both this sort and the join's sorts.
        drafts = materialize(choose_drafts(versions))
        return DraftBatch(
            self._keep("pages", drafts.sortWithinPartitions("fetch_id")),
            self._keep(
                "renderings", versions.filter(isnull("fetch_id")).drop("fetch_id")
            ),
        )

    def _final_models(self, drafts: DataFrame) -> CorpusModels:
        if not self._fixed_models:
            corpus = drafts.limit(0) if self._is_fitted() else self._whole_corpus()
            models = load_or_fit_corpus_models(
                self._source, self._output, corpus, self._extraction, _WHOLE_FEED
            )
            frequencies = self._keep(
                "frequencies", scoring_frequencies(models.frequencies)
            )
            self._fixed_models = CorpusModels(frequencies, models.detector)
        return self._fixed_models

    def _whole_corpus(self) -> DataFrame:
        """Return the latest page for each URL in the feed, plus index records for other URLs."""
        pages = self._drafted.pages
        return _combine_drafts_with_records(
            pages, self._table.read().join(pages, "url", "anti")
        )

    def _growing_models(self, drafts: DataFrame, tag: str) -> CorpusModels:
        def update_counts(
            name: str, count_fn: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            """Add the batch's counts to a model table and return it. Idempotent across retries."""
            if (table := self._output.table(name)).version:
                *key_columns, count_column = get_columns(name)
                combined = table.read().unionByName(count_fn(drafts))
                counts = combined.groupBy(*key_columns).agg(
                    F.sum(count_column).alias(count_column)
                )
            else:
                counts = count_fn(
                    _combine_drafts_with_records(drafts, self._table.read())
                )
            return load_or_publish_model(self._source, self._output, name, counts, tag)

        count_terms = partial(
            document_frequencies, text="content", settings=self._extraction
        )
        trigrams = update_counts(
            "trigram_counts", lambda df: trigram_counts(label_by_declared_language(df))
        )
        return CorpusModels(
            update_counts("document_frequencies", count_terms),
            LanguageDetector(trigrams),
        )

    def read(self) -> DataFrame:
        """Return the current index. `fetch_id` is null for records from the initial index."""
        index = self._table.read()
        if "fetch_id" in index.columns:
            return index
        return index.withColumn("fetch_id", lit(None).cast("long"))


def stream_index_pages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Index responses as they arrive, and report each page as FETCHED in `index_events`."""
    sink = create_stream_output(spark, output, settings)
    feed = Feed(source, "responses", sink, settings.streaming)
    index = LiveIndex(source, sink, settings, feed)

    def process_batch(pages: DataFrame, tag: str) -> None:
        index.add(pages, tag)
        sink.table("index_events").append(build_fetch_events(pages, "index"), tag)

    with closing(index):
        feed.run("index", with_row_position(feed.rows).filter(is_page()), process_batch)
    url_column, *other_columns = get_columns("search_index")
    return index.read().select(url_column, "fetch_id", *other_columns)


def _combine_drafts_with_records(drafts: DataFrame, index: DataFrame) -> DataFrame:
    """Union the `content` and `declared` languages of drafts and existing index records."""
    codes = array_remove(array_compact(transform("languages", language_code)), "")
    declared = transform(codes, lambda code: make_struct(code=code))
    records = index.select(col("text").alias("content"), declared.alias("declared"))
    return drafts.select(records.columns).unionByName(records, allowMissingColumns=True)
