"""Extract page descriptions from meta tags, JSON-LD and configured selectors."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, transform

from trawline.functions.arrays import bind, find_first, make_struct
from trawline.functions.entities import decode_entities
from trawline.functions.json_values import as_string, get_first_non_empty
from trawline.functions.markup import Needs
from trawline.functions.selectors import first_value, meta_text, select_first
from trawline.functions.text import squish
from trawline.settings import SelectorSettings

# Meta tags that may contain a description, in priority order.
DESCRIPTION_METAS = {
    "description": "meta[name=description]",
    "og:description": "meta[property=og:description]",
    "twitter:description": "meta[name=twitter:description]",
    "itemprop": "meta[itemprop=description]",
}


def description_needs(selectors: SelectorSettings) -> Needs:
    """Return the parsed fields and selectors required by this module's expressions."""
    return Needs(
        ["texts", "jsonld"], (*DESCRIPTION_METAS.values(), *selectors.description)
    )


@cache
def declared_description() -> Column:
    """Return a struct of the first meta tag or JSON-LD `description` and its `source`, or null."""
    return _first_readable(_declared_candidates())


@cache
def own_description(selectors: SelectorSettings) -> Column:
    """Return a struct of the document's `description` and its `source`, or null.

    Selector matches (`main_content`) take precedence over meta tags and JSON-LD (`meta`).
    """
    selected = _build_candidate(first_value(selectors.description), "main_content")
    fallbacks = transform(
        _declared_candidates(),
        lambda candidate: _build_candidate(candidate["description"], "meta"),
    )
    return _first_readable(concat(array(selected), fallbacks))


def _build_candidate(text: Column, source: Column | str) -> Column:
    return make_struct(description=text, source=lit(source))


def _declared_candidates() -> Column:
    meta_candidates = [
        _build_candidate(bind(select_first(selector), meta_text), source)
        for source, selector in DESCRIPTION_METAS.items()
    ]
    jsonld_candidates = transform(
        "items",
        lambda item: _build_candidate(
            as_string(get_first_non_empty(item, "description", "desc")), "jsonld"
        ),
    )
    return concat(array(*meta_candidates), jsonld_candidates)


def _first_readable(candidates: Column) -> Column:
    def normalize(candidate: Column) -> Column:
        return _build_candidate(
            squish(decode_entities(candidate["description"])), candidate["source"]
        )

    return find_first(
        transform(candidates, normalize), lambda c: c["description"] != ""
    )
