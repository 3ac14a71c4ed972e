"""Parse robots.txt files and evaluate their rules (RFC 9309)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    exists,
    flatten,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from trawline.functions.arrays import bind, find_first, empty_if_null, make_struct
from trawline.functions.text import matches, non_empty, trim, strip_bom
from trawline.functions.urls import is_web_url


def _extract_directives(body: Column, name_pattern: str) -> Column:
    """Extract matching directives as `name:value`, without comments or surrounding whitespace."""
    whitespace = r"[\p{IsWhite_Space}&&[^\r\n]]*+"
    pattern = rf"(?i)(?<![^\r\n]){whitespace}((?:{name_pattern}){whitespace}:[^\r\n#]*)"

    def normalize_directive(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        return concat_ws(":", name, trim(substr(line, instr(line, ":") + 1)))

    return transform(
        empty_if_null(matches(strip_bom(body), pattern, 1)), normalize_directive
    )


def extract_sitemap_urls(body: Column) -> Column:
    """Extract the distinct web URLs from the sitemap directives."""
    urls = transform(
        _extract_directives(body, "sitemap"),
        lambda line: regexp_replace(line, r"\Asitemap:", ""),
    )
    return array_distinct(F.filter(urls, is_web_url))


def parse_user_agent_groups(body: Column) -> Column:
    """Split the file into groups of consecutive user-agent lines followed by their rules."""
    text = array_join(
        _extract_directives(body, "user-agent|allow|disallow|crawl-delay"), "\n"
    )
    delimited = regexp_replace(
        text, r"(?md)^(?!user-agent:)(.*+)\n(?=user-agent:)", "$1\r"
    )
    return transform(split(delimited, "\r"), lambda group: split(group, "\n"))


def get_agent_directives(groups: Column, user_agent: str) -> Column:
    """Concatenate the lines of all groups matching the user agent, or return null if none match."""

    def matches_agent(group: Column) -> Column:
        return exists(
            group, lambda line: lower(line) == f"user-agent:{user_agent.lower()}"
        )

    return bind(array_join(flatten(F.filter(groups, matches_agent)), "\n"), non_empty)


def extract_rule_paths(lines: Column, name: str) -> Column:
    """Extract the distinct `allow` or `disallow` paths, sorted by code point."""
    return sort_array(
        array_distinct(empty_if_null(matches(lines, rf"(?md)^{name}:(.+)", 1)))
    )


def crawl_delay(lines: Column) -> Column:
    """Return the first crawl delay that is a plain decimal number, or null if there is none."""
    value = regexp_extract(lines, r"(?md)^crawl-delay:([0-9]+(?:\.[0-9]+)?)$", 1)
    return value.try_cast("double")


def sort_rules_by_precedence(allow_paths: Column, disallow_paths: Column) -> Column:
    """Sort a host's rules by precedence: longest path first, with Allow winning ties.

    Each rule stores the literal segments between its wildcards in `pieces`, so paths are split
    once per host rather than once per URL.
    """

    def build_rules(paths: Column, is_disallow: bool) -> Column:
        return transform(
            paths,
            lambda path: make_struct(
                precedence=-length(path),
                denies=lit(is_disallow),
                path=path,
                pieces=split(regexp_replace(path, r"\$\z", "#"), r"\*"),
            ),
        )

    return sort_array(
        concat(build_rules(allow_paths, False), build_rules(disallow_paths, True))
    )


def find_matching_rule(rules: Column, target: Column) -> Column:
    """Return the first rule from `sort_rules_by_precedence` matching the request target, or null.

    Neither rules nor targets can contain `#`, so it serves as an end-of-string sentinel. Segments
    are matched left to right by substring search, so a malicious rule cannot cause backtracking.
    """

    def consume_segment(remaining: Column, segment: Column) -> Column:
        position = when(segment == "", 1).otherwise(instr(remaining, segment))
        return when(position > 0, substr(remaining, position + length(segment)))

    def matches_segments(path: Column, segments: Column) -> Column:
        return (
            path.startswith(segments[0])
            & aggregate(segments, path, consume_segment).isNotNull()
        )

    return bind(
        concat(target, lit("#")),
        lambda path: find_first(
            rules, lambda rule: matches_segments(path, rule["pieces"])
        ),
    )
