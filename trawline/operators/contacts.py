"""Extract contact records from pages and aggregate them into a per-company directory."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from trawline.functions.addresses import ADDRESS_NEEDS, merged_addresses
from trawline.functions.arrays import bind, null_if_empty, empty_if_null, make_struct
from trawline.functions.contacts import (
    ANCHOR_NEEDS,
    COUNTRY_NEEDS,
    emails,
    inferred_country,
    social_links,
)
from trawline.functions.phones import (
    DialPlan,
    fax_candidates,
    normalize_numbers,
    phone_candidates,
)
from trawline.functions.text import collapse_spaces
from trawline.operators.ranking import add_group_row_numbers

CONTACT_FIELDS = ("emails", "phones", "faxes", "social_media", "addresses")
PHONE_PARSE_SPEC = ANCHOR_NEEDS | COUNTRY_NEEDS
CONTACT_PARSE_SPEC = PHONE_PARSE_SPEC | ADDRESS_NEEDS


@cache
def page_numbers(plans: tuple[DialPlan, ...]) -> Column:
    """Build a struct of a screened page's normalised `phones` and `faxes`."""

    def normalize(country: Column) -> Column:
        candidate_lists = array(phone_candidates(), fax_candidates())
        return transform(
            candidate_lists,
            lambda candidates: normalize_numbers(candidates, country, plans),
        )

    return bind(
        bind(inferred_country()["country"], normalize),
        lambda numbers: make_struct(phones=numbers[0], faxes=numbers[1]),
    )


@cache
def contact_record(plans: tuple[DialPlan, ...]) -> Column:
    """Build a struct of a screened page's `CONTACT_FIELDS`.

    Empty fields are null, and the struct itself is null if every field is empty.
    """

    def build_record(numbers: Column) -> Column:
        addresses = transform(
            merged_addresses(), lambda address: address.dropFields("source")
        )
        arrays = (
            emails(),
            numbers["phones"],
            numbers["faxes"],
            social_links(),
            addresses,
        )
        return struct(
            *[
                null_if_empty(values).alias(name)
                for name, values in zip(CONTACT_FIELDS, arrays)
            ]
        )

    def null_if_all_null(record: Column) -> Column:
        return when(
            greatest(*[record[name].isNotNull() for name in CONTACT_FIELDS]), record
        )

    return bind(bind(page_numbers(plans), build_record), null_if_all_null)


def explode_by_kind(value_name: str, **arrays: Column) -> Column:
    """Explode each named array into one (`kind`, value) row per distinct element."""

    def tag_with_kind(kind: str, values: Column) -> Column:
        return transform(
            array_distinct(empty_if_null(values)),
            lambda value: struct(lit(kind).alias("kind"), value.alias(value_name)),
        )

    return inline(
        concat(*[tag_with_kind(kind, values) for kind, values in arrays.items()])
    )


def build_contact_directory(documents: DataFrame) -> DataFrame:
    """Rank each company's contact details by document count within each kind."""
    details = explode_by_kind(
        "detail",
        email=transform("emails", lambda email: lower(email)),
        phone=col("phones"),
        fax=col("faxes"),
        social=flatten("social_media.links"),
        address=transform("addresses.raw", lambda raw: collapse_spaces(lower(raw))),
    )
    detail_counts = (
        documents.select("company_id", "received_at", details)
        .groupBy("company_id", "kind", "detail")
        .agg(
            count("*").alias("document_count"), F.max("received_at").alias("last_seen")
        )
    )
    order_by = [desc("document_count"), "detail"]
    ranked = add_group_row_numbers(
        detail_counts, ["company_id", "kind"], order_by, "detail_rank"
    )
    return ranked.withColumn("detail_rank", col("detail_rank").cast("int"))
