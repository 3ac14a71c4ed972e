"""Extract keywords from page metadata, model responses and plain text."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from trawline.functions.arrays import (
    filter_map,
    find_first,
    flat_map,
    empty_if_null,
    make_struct,
)
from trawline.functions.json_values import (
    as_list,
    as_name,
    as_object,
    get_matching_members,
)
from trawline.functions.markup import Needs
from trawline.functions.selectors import meta_text, select_all
from trawline.functions.text import trim

# Words too generic to be standalone keywords.
STOP_WORDS = (
    "keyword keywords tag tags about after also an and are as at be before by can for from has"
    " have he her here his in into is it its more most not of on or other our out over shall she"
    " than that the their them then there they this to under us use used using via was we were"
    " will with you your"
).split()
MIN_KEYWORD_CHARS = 2
MAX_KEYWORD_CHARS = 100

_KEYWORD_METAS = tuple(
    f"meta[{name}*=keyword i]" for name in ("name", "property", "itemprop")
)
META_KEYWORD_NEEDS = Needs(selectors=_KEYWORD_METAS)
KEYWORD_NEEDS = META_KEYWORD_NEEDS | Needs(["jsonld"])

_PUNCTUATION = r"(?U)[^\p{L}\p{N}\s_-]"


def _has_keyword_length(phrase: Column) -> Column:
    return length(phrase).between(MIN_KEYWORD_CHARS, MAX_KEYWORD_CHARS)


def _normalize_phrases(phrases: Column) -> Column:
    """Lowercase phrases, replace `-` and `_` with spaces, filter by length and deduplicate."""
    normalized = transform(
        phrases, lambda x: lower(trim(regexp_replace(x, "[-_]+", " ")))
    )
    return empty_if_null(array_distinct(F.filter(normalized, _has_keyword_length)))


def clean_keywords(raw_keywords: Column) -> Column:
    """Split keyword strings into distinct phrases, removing punctuation and stop words."""
    lines = regexp_replace(array_join(raw_keywords, "\n"), r"[,;|\t•]", "\n")
    phrases = split(regexp_replace(lines, _PUNCTUATION, " "), "\n")
    return array_except(
        _normalize_phrases(phrases), split(lit(" ".join(STOP_WORDS)), " ")
    )


def clean_model_keywords(response: Column, limit: int) -> Column:
    """Return the first `limit` phrases in a model response, stripped of numbering and bullets."""
    stripped = regexp_replace(trim(response), r"(?U)\A(?:\d+[.):-]|-+|[•·])", "")
    lines = regexp_replace(stripped, "[,;]", "\n")
    unnumbered = regexp_replace(lines, r"(?Umd)^[^\S\n]*+[\d.):•-]+", "")
    phrases = split(regexp_replace(unnumbered, _PUNCTUATION, ""), "\n")
    return F.slice(_normalize_phrases(phrases), 1, limit)


@cache
def meta_keywords(limit: int) -> Column:
    """Extract keywords from the page's meta tags, cleaning each tag separately."""
    keywords = flat_map(
        select_all(*_KEYWORD_METAS), lambda meta: clean_keywords(array(meta_text(meta)))
    )
    return F.slice(keywords, 1, limit)


@cache
def jsonld_keywords(limit: int) -> Column:
    """Extract keywords and subjects from the page's JSON-LD objects, cleaned as a single list."""

    def extract_subjects(item: Column) -> Column:
        about = when(as_object(item["about"]).isNull(), item["about"])
        return flat_map(
            concat(get_matching_members(item, "(?i)keyword"), array(about)), as_list
        )

    names = filter_map(flat_map(col("items"), extract_subjects), as_name)
    return F.slice(clean_keywords(names), 1, limit)


@cache
def own_keywords(limit: int) -> Column:
    """Return `keywords` and `keywords_source` from meta tags, then JSON-LD, or null if none."""
    keywords_by_source = {
        "meta": meta_keywords(limit),
        "jsonld": jsonld_keywords(limit),
    }
    candidates = [
        make_struct(keywords=keywords, keywords_source=lit(source))
        for source, keywords in keywords_by_source.items()
    ]
    return find_first(
        array(*candidates), lambda candidate: size(candidate["keywords"]) > 0
    )


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, some of which may be empty."""
    return split(lower(regexp_replace(text, r"[^\p{L}\p{N} ]+", " ")), " ")


def is_term(word: Column) -> Column:
    """Check whether the word has a valid keyword length and is not a stop word."""
    return _has_keyword_length(word) & ~word.isin(STOP_WORDS)
