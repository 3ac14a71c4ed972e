"""Expressions for parsing sitemaps and sitemap indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_xml, get, regexp_extract, transform, when

from trawline.functions.arrays import bind, distinct_by, empty_if_null, make_struct
from trawline.functions.text import non_empty, trim, strip_bom

_ENTRIES_SCHEMA = "array<struct<loc:array<string>,lastmod:array<string>>>"
# Holds unparseable input. The name is not valid in XML, so it cannot collide with an element.
_CORRUPT_RECORD_COLUMN = "#broken"
_SITEMAP_SCHEMA = f"url {_ENTRIES_SCHEMA}, sitemap {_ENTRIES_SCHEMA}, `{_CORRUPT_RECORD_COLUMN}` string"
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

# XML allows whitespace, comments and processing instructions before and after the root element.
_XML_MISC = r"(?:[ \t\r\n]++|(?><!--.*?-->)|(?><\?.*?\?>))*+"
_DOCTYPE = r"(?><!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)?"
_CONTENT = r"(?:[^<]++|(?><!--.*?-->)|(?><!\[CDATA\[.*?\]\]>)|<(?!/\1\s*>))*+"
_ROOT = rf"<([^\s/>]++)(?:[^>]*+(?<=/)>|{_CONTENT}</\1\s*>)"
# Captures the root element's name and rejects trailing content, since `from_xml` does neither.
_SINGLE_ROOT_DOCUMENT = rf"(?s)\A{_XML_MISC}{_DOCTYPE}{_XML_MISC}{_ROOT}{_XML_MISC}\z"


def sitemap_entries(xml: Column) -> Column:
    """Return `(url, kind, lastmod)` structs deduplicated by URL, or null for malformed XML."""

    def build_entries(children: Column, kind: Column) -> Column:
        def build_entry(child: Column) -> Column:
            return make_struct(
                url=trim(get(child["loc"], 0)),
                kind=kind,
                lastmod=non_empty(trim(get(child["lastmod"], 0))),
            )

        entries = F.filter(
            transform(children, build_entry), lambda entry: entry["url"] != ""
        )
        return empty_if_null(distinct_by(entries, lambda entry: entry["url"]))

    def extract_entries(document: Column) -> Column:
        root, tree = document["root"], document["tree"]
        is_index = root == "sitemapindex"
        children = when(root == "urlset", tree["url"]).when(is_index, tree["sitemap"])
        kind = when(is_index, "sitemap").otherwise("page")
        return when(
            (root != "") & tree[_CORRUPT_RECORD_COLUMN].isNull(),
            build_entries(children, kind),
        )

    def parse_xml(text: Column) -> Column:
        return make_struct(
            root=regexp_extract(text, _SINGLE_ROOT_DOCUMENT, 1),
            tree=from_xml(text, _SITEMAP_SCHEMA, _XML_OPTIONS),
        )

    return bind(bind(strip_bom(xml), parse_xml), extract_entries)
