"""Jobs that build and update the search index."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_filter,
    size,
    transform_values,
)

from trawline.cluster.parallel import estimate_file_bytes, repartition_if_needed
from trawline.cluster.scratch import materialize, temporary_tables
from trawline.functions.responses import is_page, is_success
from trawline.operators.backfill import (
    GENERATED_FIELDS,
    index_to_drafts,
    generate_missing_fields,
    with_fields,
)
from trawline.operators.discovery import FETCH_ORDER
from trawline.operators.documents import CorpusModels
from trawline.operators.enrichment import get_latest_renderings, rendering_hash
from trawline.operators.index import (
    DIAGNOSTIC_KEYS,
    choose_drafts,
    complete_records,
    draft_versions,
    upsert_records,
)
from trawline.operators.merging import prefilter_by_keys, merge_by_key
from trawline.operators.ranking import earliest_per, latest_per
from trawline.operators.selection import (
    PLACE,
    with_row_position,
    transform_selected_rows,
)
from trawline.operators.sieve import BloomFilter
from trawline.plans.steps import load_or_fit_corpus_models
from trawline.settings import DEFAULTS, PAGE_LIMITS, Settings
from trawline.sources.buckets import BucketedTable
from trawline.sources.inputs import (
    Source,
    is_state_in_output,
    read_optional,
    read_state,
    read_table,
)
from trawline.sources.lookups import read_dial_plans
from trawline.sources.outputs import Output, VersionedTable
from trawline.sources.schemas import get_columns

# Takes drafts and returns the corpus models used to complete them.
ModelFitter = Callable[[DataFrame], CorpusModels]


class DraftBatch(NamedTuple):
    """Materialized drafts for a batch of pages, and the parsed renderings of their URLs."""

    pages: DataFrame
    renderings: DataFrame


class RecordBuilder:
    """Builds index records from fetched pages, using a source's auxiliary tables.

    Methods take the responses and a separate `selected` DataFrame with one `fetch_id` per `url`,
    so selection uses only narrow columns and response bodies are not shuffled. Corpus models are
    fitted on the selected pages unless the source or `fit_models` provides them.
    """

    def __init__(
        self, source: Source | str, output: Output, settings: Settings
    ) -> None:
        self._source = source
        self._output = output
        self._settings = settings
        self._renderings = with_row_position(
            read_optional(output.spark, source, "rendered_pages")
        )
        self._plans = read_dial_plans(output.spark, source)

    def publish(self, responses: DataFrame, selected: DataFrame) -> DataFrame:
        """Publish the records for the selected pages as `index_records` and return them."""
        with temporary_tables(self._output.spark):
            records = self._complete(
                materialize(self.drafts(responses, selected)), None
            )
            return self._output.table("index_records").publish(records)

    def upsert(
        self,
        index: VersionedTable,
        responses: DataFrame,
        selected: DataFrame,
        tag: str,
        fit_models: ModelFitter | None = None,
        draft_batch: DraftBatch | None = None,
    ) -> None:
        """Upsert records for the selected pages into `index`, keeping the latest per URL.

        Pages and renderings in `draft_batch` are reused without reparsing. If provided, it must
        cover the URLs of all selected pages.
        """
        if not index.has(tag):
            with temporary_tables(self._output.spark):
                records = self._complete(
                    self._reusing(draft_batch, responses, selected), fit_models
                )
                index.upsert(records, ["url"], ["indexed_at", "fetch_id"], tag)

    def drafts(
        self,
        responses: DataFrame,
        selected: DataFrame,
        parsed_renderings: DataFrame | None = None,
    ) -> DataFrame:
        """Build drafts for the selected pages from their materialized `versions`."""
        return choose_drafts(self.versions(responses, selected, parsed_renderings))

    def versions(
        self,
        responses: DataFrame,
        selected: DataFrame,
        parsed_renderings: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize `draft_versions` for only the selected pages and their latest renderings.

        If `parsed_renderings` is provided, it is used instead of reading `rendered_pages`.
        """
        build_versions = partial(
            draft_versions, plans=self._plans, settings=self._settings.extraction
        )
        pages = with_row_position(responses).filter(is_page())
        selected_pages = pages.join(selected, "fetch_id", "semi").select("url", *PLACE)
        if parsed_renderings is not None:
            raw_versions = transform_selected_rows(
                selected_pages, build_versions, pages, self._renderings.limit(0)
            )
            return raw_versions.unionByName(parsed_renderings, allowMissingColumns=True)
        candidates = prefilter_by_keys(self._renderings, selected_pages, "url").select(
            "url", "timestamp_ms", rendering_hash(), *PLACE
        )
        # Use an inner join: a semi-join would be pushed below the hash and shuffle page content.
        latest_renderings = get_latest_renderings(candidates).join(
            selected_pages.select("url"), "url"
        )
        row_positions = selected_pages.select(*PLACE).union(
            latest_renderings.select(*PLACE)
        )
        return transform_selected_rows(
            row_positions, build_versions, pages, self._renderings
        )

    def _reusing(
        self, draft_batch: DraftBatch | None, responses: DataFrame, selected: DataFrame
    ) -> DataFrame:
        if draft_batch is None:
            return materialize(self.drafts(responses, selected))
        join_keys = ["fetch_id", "url"]
        selected, id_stats = _materialize_with_id_stats(selected)
        candidates = draft_batch.pages.filter(
            col("fetch_id").between(id_stats["first"], id_stats["last"])
        )
        drafts = candidates.join(selected, join_keys, "semi")
        missing, missing_stats = _materialize_with_id_stats(
            selected.join(candidates, join_keys, "anti")
        )
        if missing_stats["count"]:
            parsed_renderings = BloomFilter(missing, "url").passed(
                draft_batch.renderings
            )
            drafts = self.drafts(responses, missing, parsed_renderings).unionByName(
                drafts
            )
        return materialize(drafts)

    def _complete(self, drafts: DataFrame, fit_models: ModelFitter | None) -> DataFrame:
        extraction = self._settings.extraction
        models = (
            fit_models(drafts)
            if fit_models
            else load_or_fit_corpus_models(
                self._source, self._output, drafts, extraction
            )
        )
        return complete_records(drafts, models, self._settings)


def get_latest_fetch_ids(responses: DataFrame) -> DataFrame:
    """Return the `fetch_id` of each URL's latest fetched page."""
    return latest_per(responses.filter(is_page()), ["url"], FETCH_ORDER).select(
        "url", "fetch_id"
    )


def get_or_create_index(source: Source | str, output: Output) -> VersionedTable:
    """Return the output's `search_index`, initializing it from the source if it does not exist."""
    index = output.table("search_index")
    if not index.version:
        index.publish(read_state(source, output, "search_index"))
    return index


def index_fetched_pages(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Build one index record from each URL's latest page.

    Publishes `index_records`, plus a JSON Lines copy in `index_lines` for bulk loading.
    """
    out = Output(spark, output)
    records = _publish_latest_records(source, out, settings)
    common_columns = [
        name for name in get_columns("search_index") if name in records.columns
    ]
    records = records.select(
        *common_columns, *records.drop("fetch_id", *common_columns).columns
    )
    out.table("index_lines", "json").publish(records)
    return records


def index_extraction_notes(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Publish `index_records` with diagnostics on text extraction and truncation."""
    diagnostic_settings = settings.updated(
        {"indexing": {"fields": {**settings.indexing.fields, **DIAGNOSTIC_KEYS}}}
    )
    records = _publish_latest_records(
        source, Output(spark, output), diagnostic_settings
    )
    return records.select(
        "url", "fetch_id", "indexed_at", "text", *DIAGNOSTIC_KEYS.values()
    )


def upsert_search_index(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Upsert new records into the index, keeping the latest per URL, and publish `search_index`.

    The index is bucketed by URL. An external index is rewritten into buckets in full; if the index
    is already in the output, only the affected buckets are read and rewritten.
    """
    out = Output(spark, output)
    index = read_state(source, out, "search_index")
    records = _publish_latest_records(source, out, settings)
    _merge_into_index(source, out, records, _upsert_latest_records, settings)
    return upsert_records(index, records).select(*get_columns("search_index"), "action")


def backfill_index_fields(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill missing description, keywords, languages and company fields in the index.

    No pages are refetched. Term frequencies and language models are fitted on the full text of
    records with enough text, and only those records are backfilled. The generated values are
    published as `backfilled_fields`, then merged into `search_index`. Returns the updated index
    with a `<field>_filled` flag for each generated field.
    """
    out = Output(spark, output)
    extraction = settings.extraction
    drafts = index_to_drafts(
        repartition_if_needed(read_state(source, out, "search_index"), "url"),
        extraction,
    )
    with temporary_tables(spark):
        generated = generate_missing_fields(
            drafts,
            load_or_fit_corpus_models(source, out, drafts, extraction),
            extraction,
        )
        fields = out.table("backfilled_fields").publish(generated)
    index = _merge_into_index(source, out, fields, with_fields, settings)

    def with_filled_flags(records: DataFrame, backfilled: DataFrame) -> DataFrame:
        flags = [isnotnull(name).alias(f"{name}_filled") for name in GENERATED_FIELDS]
        return records.join(backfilled.select("url", *flags), "url", "left").fillna(
            False
        )

    return merge_by_key(
        index.select(get_columns("search_index")), fields, with_filled_flags
    )


def append_new_index_records(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = PAGE_LIMITS,
) -> DataFrame:
    """Index in create-only mode: append the earliest page of each URL not yet in the index.

    Pages for already indexed URLs are filtered out before parsing. Only new records are written.
    """
    out = Output(spark, output)
    builder = RecordBuilder(source, out, settings)
    pages = read_table(spark, source, "responses").filter(is_page())
    index = get_or_create_index(source, out)
    existing_records = index.read()
    earliest_fetches = earliest_per(pages, ["url"], FETCH_ORDER).select(
        "url", "fetch_id"
    )
    new_records = builder.publish(
        pages, earliest_fetches.join(existing_records, "url", "anti")
    )
    index.append(new_records)

    columns = get_columns("search_index")
    records = existing_records.select(
        *columns, lit("kept").alias("action")
    ).unionByName(new_records.select(*columns, lit("created").alias("action")))
    skipped_count = coalesce("count", lit(0)) - (col("action") == "created").cast("int")
    return records.join(pages.groupBy("url").count(), "url", "left").select(
        *columns, "action", skipped_count.alias("refused")
    )


def export_allowed_metadata(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each fetched URL and its allow-listed metadata to `metadata_lines` as JSON Lines."""
    allowed_keys = list(settings.indexing.exported_keys)
    allowed_metadata = map_filter("metadata", lambda key, _: key.isin(allowed_keys))
    without_nulls = transform_values(
        allowed_metadata, lambda _, values: array_compact(values)
    )
    fields = map_filter(without_nulls, lambda _, values: size(values) > 0)
    pages = read_table(spark, source, "responses").filter(is_success())
    export = pages.select("fetch_id", "url", fields.alias("fields"))
    Output(spark, output).table("metadata_lines", "json").publish(export)
    return export.select(
        "fetch_id", "url", explode(col("fields")).alias("field_name", "field_values")
    ).select("fetch_id", "field_name", "url", "field_values")


def _publish_latest_records(
    source: Source | str, output: Output, settings: Settings
) -> DataFrame:
    responses = read_table(output.spark, source, "responses")
    return RecordBuilder(source, output, settings).publish(
        responses, get_latest_fetch_ids(responses)
    )


def _materialize_with_id_stats(pages: DataFrame) -> tuple[DataFrame, dict]:
    """Return materialized pages and their `fetch_id` min (`first`), max (`last`) and `count`."""
    observation = Observation()
    fetch_id = col("fetch_id")
    metrics = (
        F.min(fetch_id).alias("first"),
        F.max(fetch_id).alias("last"),
        count(fetch_id).alias("count"),
    )
    return materialize(pages.observe(observation, *metrics)), observation.get


def _upsert_latest_records(index: DataFrame, records: DataFrame) -> DataFrame:
    return upsert_records(index, records).drop("action")


def _merge_into_index(
    source: Source | str,
    output: Output,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Publish `merge_fn(index, changes)` as the output's `search_index` and read it back."""
    table = BucketedTable(output, "search_index", settings.storage.index_bucket_bytes)
    if is_state_in_output(source, output, "search_index"):
        table.merge(changes, merge_fn)
    else:
        index = read_state(source, output, "search_index")
        table.rewrite(
            merge_fn(index, changes),
            estimate_file_bytes(index) + estimate_file_bytes(changes),
        )
    return table.read()
