"""Extract the languages declared by a page."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract,
    transform,
)

from trawline.functions.arrays import distinct_by, flat_map, make_struct
from trawline.functions.json_values import as_list, get_matching_members, filter_strings
from trawline.functions.markup import Needs
from trawline.functions.selectors import (
    OG_LOCALE,
    attribute,
    html_lang,
    og_locale,
    select_first,
)

_TWITTER_LANGUAGE = "meta[name=twitter:language]"
LANGUAGE_NEEDS = Needs(["jsonld"], ["html", OG_LOCALE, _TWITTER_LANGUAGE])


def language_code(tag: Column) -> Column:
    """Return a language tag's first two letters capitalised (`en_US` -> `En`); empty if invalid."""
    prefix = regexp_extract(lower(tag), r"(?U)\A\s*(\p{L}{2})\p{L}*+(?:[-_]|\s*\z)", 1)
    return initcap(prefix)


@cache
def declared_languages() -> Column:
    """Return distinct language codes, each with the `source` and `tag` of its first occurrence."""

    def make_declaration(source: str, tag: Column) -> Column:
        return make_struct(source=lit(source), tag=tag)

    def extract_language_values(item: Column) -> Column:
        return flat_map(get_matching_members(item, r"(?i)\A(?:in)?language\z"), as_list)

    twitter_language = attribute(select_first(_TWITTER_LANGUAGE), "content")
    html_declarations = array(
        make_declaration("html_lang", html_lang()),
        make_declaration("og:locale", og_locale()),
        make_declaration("twitter:language", twitter_language),
    )
    jsonld_declarations = transform(
        filter_strings(flat_map(col("items"), extract_language_values)),
        lambda tag: make_declaration("jsonld", tag),
    )
    declarations = transform(
        concat(html_declarations, jsonld_declarations),
        lambda x: x.withField("code", language_code(x["tag"])),
    )
    return distinct_by(
        F.filter(declarations, lambda x: x["code"] != ""), lambda x: x["code"]
    )
