"""Crawl configuration, grouped by pipeline stage."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

TextModel = Callable[[list[str]], Sequence[str | None]]
ModelLoader = Callable[[], TextModel] | str

QUEUE_PHASES = ("seed", "claim", "outcome")
STANDARD_RULES = "standard"


def _require_choice(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def _require_positive(group: object, *names: str) -> None:
    for name in names:
        if getattr(group, name) <= 0:
            raise ValueError(f"{name} must be above 0")


@dataclass(frozen=True)
class ScheduleSettings:
    """Settings for fetch scheduling and URL claims."""

    due_statuses: tuple[str, ...] = ("NEW", "DISCOVERED")
    refetch_minutes: int = 1440
    retry_minutes: int = 30
    acknowledged_minutes: int = 5
    claim_batch_size: int = 80
    claim_timeout_seconds: int = 300
    # Cycle phases whose writes are staged for a SQL frontier.
    staged_phases: tuple[str, ...] = QUEUE_PHASES

    def __post_init__(self) -> None:
        _require_positive(self, "claim_batch_size", "claim_timeout_seconds")
        for phase in self.staged_phases or [None]:
            _require_choice("staged_phases", phase, *QUEUE_PHASES)


@dataclass(frozen=True)
class AdmissionSettings:
    """Settings that control which discovered URLs may enter the frontier."""

    max_url_length: int = 2048
    segment_repeat_limit: int = 3
    max_depth: int = 2
    rule_set: str = STANDARD_RULES
    # Strip session ids and tracking parameters from discovered URLs instead of rejecting them.
    rewrite_urls: bool = False
    # "host" and "domain" reject links that point outside the source page's host or domain.
    scope: str = "any"
    multi_label_suffixes: tuple[str, ...] = (
        "co.uk",
        "co.jp",
        "co.kr",
        "com.au",
        "com.br",
        "co.example",
    )
    max_outlinks: int | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "max_url_length", "segment_repeat_limit")
        if self.max_depth < 0:
            raise ValueError("max_depth must not be negative")
        _require_choice("scope", self.scope, "any", "domain", "host")


@dataclass(frozen=True)
class PolitenessSettings:
    """Settings for per-host request quotas and rate limits."""

    agent: str = "examplebot"
    list_count: int = 10
    default_delay_seconds: float = 1.0
    max_delay_seconds: float = 30.0
    urls_per_host: int = 100
    max_hosts: int = 50

    def __post_init__(self) -> None:
        _require_positive(self, "list_count", "urls_per_host", "max_hosts")


@dataclass(frozen=True)
class SelectorSettings:
    """Selectors that locate page content and metadata; see `trawline.functions.selectors`."""

    content: tuple[str, ...] = (
        "article",
        "main",
        "section",
        "div[class*=content i]",
        "div[class*=post i]",
        "div[class*=article i]",
    )
    boilerplate: tuple[str, ...] = ("header", "footer", "nav", "form")
    asides: tuple[str, ...] = (
        "table",
        "[id=comment i]",
        "[id=comments i]",
        "[class~=comment i]",
        "[class~=comments i]",
    )
    canonical: tuple[str, ...] = ("link[rel=canonical]@href",)
    title: tuple[str, ...] = (
        "meta[property=og:title]@content",
        "title",
        "meta[name=title]@content",
        "h1",
    )
    description: tuple[str, ...] = (
        "meta[property=og:description]@content",
        "meta[name=description]@content",
        "meta[name=Description]@content",
    )
    keywords: tuple[str, ...] = (
        "meta[name=keywords]@content",
        "meta[name=Keywords]@content",
    )
    author: tuple[str, ...] = (
        "meta[name=author]@content",
        "meta[name=Author]@content",
        "[itemprop=author]@content",
        "[itemprop=author]",
    )
    published_date: tuple[str, ...] = (
        "meta[property=article:published_time]@content",
        "meta[itemprop=datePublished]@content",
        "[itemprop=datePublished]@content",
        "meta[name=pubdate]@content",
        "time[itemprop=datePublished]@datetime",
        "time@datetime",
        "meta[name=publishedDate]@content",
    )
    last_modified: tuple[str, ...] = (
        "meta[property=og:updated_time]@content",
        "meta[itemprop=dateModified]@content",
        "[itemprop=dateModified]@content",
        "meta[http-equiv=last-modified]@content",
        "meta[name=last-modified]@content",
    )


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for extracting documents from pages. A limit of None means unlimited."""

    max_body_bytes: int | None = None
    max_screened_chars: int | None = None
    max_html_chars: int | None = None
    min_content_chars: int = 50
    selectors: SelectorSettings = SelectorSettings()
    # "model" tries a text model and falls back to an extractive summary; "none" generates nothing.
    description_mode: str = "model"
    description_chars: int = 160
    summary_sentences: int = 3
    summary_input_chars: int | None = None
    max_declared_keywords: int = 20
    max_generated_keywords: int = 12
    keyword_input_chars: int | None = None
    max_languages: int = 4
    min_language_probability: float = 0.20
    language_input_chars: int | None = None
    # See `trawline.functions.text_models` for how to specify a model.
    summary_model: ModelLoader | None = None
    keyword_model: ModelLoader | None = None

    def __post_init__(self) -> None:
        _require_positive(
            self, "description_chars", "summary_sentences", "max_generated_keywords"
        )
        _require_choice(
            "description_mode", self.description_mode, "model", "extractive", "none"
        )


@dataclass(frozen=True)
class IndexingSettings:
    """Page metadata fields to include in the search index and the export."""

    fields: Mapping[str, str] = field(
        default_factory=lambda: {
            "parse.title": "title",
            "seo_description": "description",
            "parse.keywords": "keywords",
            "languages": "languages",
            "company_id": "company_id",
            "parse.author": "author",
            "canonical": "canonical",
            "parse.publishedDate": "published_date",
            "parse.lastModified": "last_modified",
            "document_id": "document_id",
            "contact_us": "contact_us",
            "extraction_metadata": "extraction_metadata",
        }
    )
    exported_keys: tuple[str, ...] = (
        "fetch.statusCode",
        "parse.title",
        "parse.keywords",
        "parse.description",
    )


@dataclass(frozen=True)
class MonitoringSettings:
    """Settings for the reporting period and sampling rate."""

    period_seconds: int = 30
    sample_one_in: int = 10

    def __post_init__(self) -> None:
        _require_positive(self, "period_seconds", "sample_one_in")


@dataclass(frozen=True)
class StreamingSettings:
    """Settings for streaming triggers, micro-batch size and state retention."""

    # Trigger interval for a long-running job. None processes the available data and stops.
    trigger_seconds: int | None = None
    files_per_batch: int = 1000
    replay_batches: int = 3
    rediscovery_seconds: int = 3600
    # Set on the last run over a live feed to finalize all outstanding claims.
    feed_ended: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self, "files_per_batch", "replay_batches", "rediscovery_seconds"
        )


@dataclass(frozen=True)
class StorageSettings:
    """Settings for output table layout and version retention."""

    # Streaming jobs expire older versions, so a reader must finish within this many batches.
    keep_versions: int = 100
    index_bucket_bytes: int = 512 * 1024 * 1024
    # Number of URL buckets per period of passed discoveries.
    discovery_buckets: int = 8

    def __post_init__(self) -> None:
        _require_positive(
            self, "keep_versions", "index_bucket_bytes", "discovery_buckets"
        )


@dataclass(frozen=True)
class Settings:
    """Settings for one run. Batch jobs use `as_of` as the current time, never the system clock."""

    # Defaults to the timestamp of the sample crawls. The CLI passes the current time.
    as_of: datetime = datetime(2024, 1, 16, tzinfo=UTC)
    # Idempotency key: a rerun with the same id skips outputs that are already published.
    run_id: str | None = None
    schedule: ScheduleSettings = ScheduleSettings()
    admission: AdmissionSettings = AdmissionSettings()
    politeness: PolitenessSettings = PolitenessSettings()
    extraction: ExtractionSettings = ExtractionSettings()
    indexing: IndexingSettings = field(default_factory=IndexingSettings)
    monitoring: MonitoringSettings = MonitoringSettings()
    streaming: StreamingSettings = StreamingSettings()
    storage: StorageSettings = StorageSettings()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides, such as `{"admission": {"max_depth": 3}}`."""
        return _apply_overrides(self, overrides)


def _apply_overrides(group: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = {setting.name for setting in dataclasses.fields(group)}
    if unknown := sorted(set(overrides) - field_names):
        raise ValueError(
            f"unknown settings in {type(group).__name__}: {', '.join(unknown)}"
        )
    values = {
        name: _coerce_value(name, getattr(group, name), value)
        for name, value in overrides.items()
    }
    return dataclasses.replace(group, **values)


def _coerce_value(name: str, current: Any, value: Any) -> Any:
    """Coerce a value from a settings file to the type of the setting it overrides."""
    match current, value:
        case _, Mapping() if dataclasses.is_dataclass(current):
            return _apply_overrides(current, value)
        case tuple(), list():
            return tuple(value)
        case tuple(), str():
            return (value,)
        case datetime(), str():
            return datetime.fromisoformat(value)
        case float(), int():
            return float(value)
        case (bool() | int() | float()), (str() | list() | dict()):
            raise ValueError(
                f"{name} must be of type {type(current).__name__}, not {value!r}"
            )
    return value


DEFAULTS = Settings()

# Defaults for jobs that process web pages, which can be arbitrarily large. Anything these limits
# truncate or reject is flagged in the output tables.
PAGE_LIMITS = DEFAULTS.updated(
    {
        "admission": {"max_outlinks": 200},
        "extraction": {
            "max_body_bytes": 5 * 1024 * 1024,
            "max_screened_chars": 900_000,
            "max_html_chars": 1_000_000,
        },
    }
)

# Defaults for the few jobs that process only a prefix of each text.
TEXT_OPENINGS = PAGE_LIMITS.updated(
    {
        "extraction": {
            "summary_input_chars": 4000,
            "keyword_input_chars": 6000,
            "language_input_chars": 20_000,
        }
    }
)
