"""Jobs that extract contact details from pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, posexplode

from trawline.functions import addresses, contacts, phones
from trawline.functions.content import content_needs
from trawline.functions.markup import Needs
from trawline.functions.urls import document_id
from trawline.operators.contacts import (
    CONTACT_PARSE_SPEC,
    PHONE_PARSE_SPEC,
    build_contact_directory,
    contact_record,
    explode_by_kind,
    page_numbers,
)
from trawline.operators.documents import REQUEST_ORDER
from trawline.operators.pages import accepted, classify_pages, validate_pages
from trawline.operators.ranking import latest_per
from trawline.plans.steps import read_parsed_requests, read_requests
from trawline.settings import DEFAULTS, PAGE_LIMITS, Settings
from trawline.sources.inputs import Source
from trawline.sources.lookups import read_dial_plans

_SPLIT_ADDRESS_FIELDS = ("street_address", "locality", "postal_code", "raw")


def extract_emails(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract email addresses from each page's raw HTML and mailto links."""
    parsed = read_parsed_requests(spark, source, contacts.ANCHOR_NEEDS)
    return parsed.select("request_id", explode(contacts.emails()).alias("email"))


def extract_social_links(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract social media links from each page."""
    return (
        read_parsed_requests(spark, source, contacts.ANCHOR_NEEDS)
        .select("request_id", inline(contacts.social_links()))
        .select("request_id", "platform", explode("links").alias("link"))
    )


def infer_countries(spark: SparkSession, source: Source | str) -> DataFrame:
    """Infer each page's country from its address, locale, language tag or top-level domain."""
    parsed = read_parsed_requests(spark, source, contacts.COUNTRY_NEEDS)
    return parsed.withColumn("guess", contacts.inferred_country()).select(
        "request_id", "guess.*"
    )


def extract_phone_candidates(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract candidate phone and fax numbers from each page, without normalizing them."""
    pages = _read_pages_with_content(spark, source, settings, PHONE_PARSE_SPEC)
    candidates = explode_by_kind(
        "candidate", phone=phones.phone_candidates(), fax=phones.fax_candidates()
    )
    return pages.select("request_id", candidates)


def normalize_phones(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each page's phone and fax numbers to international format."""
    pages = _read_pages_with_content(spark, source, settings, PHONE_PARSE_SPEC)
    numbers = col("numbers")
    return pages.withColumn(
        "numbers", page_numbers(read_dial_plans(spark, source))
    ).select(
        "request_id",
        explode_by_kind("phone_number", phone=numbers["phones"], fax=numbers["faxes"]),
    )


def extract_jsonld_addresses(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract structured postal addresses from each page's JSON-LD."""
    parsed = read_parsed_requests(spark, source, Needs(["jsonld"]))
    return _explode_addresses(
        parsed, addresses.jsonld_addresses(), *addresses.ADDRESS_FIELDS
    )


def extract_tag_addresses(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract each page's address elements and heuristically split them into fields."""
    parsed = read_parsed_requests(spark, source, addresses.TAG_ADDRESS_NEEDS)
    return _explode_addresses(parsed, addresses.tag_addresses(), *_SPLIT_ADDRESS_FIELDS)


def extract_text_addresses(spark: SparkSession, source: Source | str) -> DataFrame:
    """Extract address-like text from each page's paragraphs, divs and list items."""
    parsed = read_parsed_requests(spark, source, addresses.TEXT_ADDRESS_NEEDS)
    return _explode_addresses(
        parsed, addresses.text_addresses(), *_SPLIT_ADDRESS_FIELDS
    )


def merge_addresses(spark: SparkSession, source: Source | str) -> DataFrame:
    """Merge and deduplicate each page's addresses from JSON-LD, address elements and free text."""
    parsed = read_parsed_requests(spark, source, addresses.ADDRESS_NEEDS)
    return _explode_addresses(
        parsed, addresses.merged_addresses(), "source", *addresses.ADDRESS_FIELDS
    )


def extract_contacts(
    spark: SparkSession, source: Source | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one record per page with its emails, phone numbers, social links and addresses."""
    pages = _read_pages_with_content(spark, source, settings, CONTACT_PARSE_SPEC)
    return pages.withColumn(
        "found", contact_record(read_dial_plans(spark, source))
    ).select("request_id", col("found").isNotNull().alias("has_contacts"), "found.*")


def company_contact_directory(
    spark: SparkSession, source: Source | str, settings: Settings = PAGE_LIMITS
) -> DataFrame:
    """Aggregate each company's contact details from the latest version of each of its documents."""
    company_requests = read_requests(spark, source).filter(col("company_id") != "")
    pages = accepted(
        validate_pages(company_requests, settings.extraction, CONTACT_PARSE_SPEC)
    )
    versions = pages.select(
        document_id(col("company_id"), col("url")).alias("document_id"),
        *("company_id", *REQUEST_ORDER),
        contact_record(read_dial_plans(spark, source)).alias("contacts"),
    )
    latest = latest_per(versions, ["document_id"], REQUEST_ORDER)
    return build_contact_directory(
        latest.select("company_id", "received_at", "contacts.*")
    )


def _read_pages_with_content(
    spark: SparkSession, source: Source | str, settings: Settings, parse_spec: Needs
) -> DataFrame:
    parse_spec |= content_needs(settings.extraction.selectors)
    return classify_pages(
        read_parsed_requests(spark, source, parse_spec), settings.extraction
    )


def _explode_addresses(
    parsed: DataFrame, address_array: Column, *fields: str
) -> DataFrame:
    exploded = parsed.select(
        "request_id", posexplode(address_array).alias("pos", "address")
    )
    return exploded.select(
        "request_id", "pos", *[f"address.{field}" for field in fields]
    )
