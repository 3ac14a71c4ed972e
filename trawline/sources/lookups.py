"""Two small, manually maintained lookup tables, compiled into expressions instead of joined."""

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from trawline.cluster.storage import Location
from trawline.functions.admission import DEFAULT_RULE_SETS, UrlRule
from trawline.functions.phones import DialPlan
from trawline.settings import STANDARD_RULES
from trawline.sources.inputs import Source, TextFiles, read_optional, read_table

MAX_URL_RULES = 10_000
# Upper bound on the number of two-letter country codes.
MAX_DIAL_PLANS = 26 * 26


def collect_with_limit(df: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {label}")
    return rows


def read_dial_plans(spark: SparkSession, source: Source | str) -> tuple[DialPlan, ...]:
    """Read the optional dial plans. Without them, phone numbers keep their original digits."""
    rows = collect_with_limit(
        read_optional(spark, source, "dial_plans"), MAX_DIAL_PLANS, "dial plans"
    )
    return tuple(
        DialPlan(row.country, row.calling_code, row.trunk_prefix, tuple(row.lengths))
        for row in rows
    )


def read_rule_sets(
    spark: SparkSession, source: Source | str
) -> dict[str, tuple[UrlRule, ...]]:
    """Read the URL rules, grouped by rule set and sorted in evaluation order.

    Rules come from the `url_rules` table or a text file (loaded as the `standard` set), falling
    back to the built-in defaults. An invalid pattern raises ValueError here, before any URL is
    evaluated.
    """
    location = Source.of(source).find(spark, "url_rules")
    if location is None:
        return DEFAULT_RULE_SETS
    if isinstance(location, TextFiles):
        rule_sets = {
            STANDARD_RULES: parse_rule_file(Location(spark, location.path).read_text())
        }
    else:
        rule_sets = {}
        rows = collect_with_limit(
            read_table(spark, source, "url_rules"), MAX_URL_RULES, "URL rules"
        )
        for row in sorted(rows, key=lambda row: row.rule_no):
            rule = UrlRule(row.rule_no, row.allows, row.regex)
            rule_sets[row.rule_set] = (*rule_sets.get(row.rule_set, ()), rule)
    _validate_patterns(spark, [rule for rules in rule_sets.values() for rule in rules])
    return rule_sets


def read_rule_set(
    spark: SparkSession, source: Source | str, name: str
) -> tuple[UrlRule, ...]:
    """Read one URL rule set. Only `standard` may be missing, in which case all URLs are rejected."""
    rule_sets = read_rule_sets(spark, source)
    if name not in (*rule_sets, STANDARD_RULES):
        raise ValueError(
            f"there is no rule set {name!r}, only {', '.join(sorted(rule_sets))}"
        )
    if name not in rule_sets:
        logging.getLogger(__name__).warning(
            "every URL will be rejected: there is no rule set %r, only %s",
            name,
            sorted(rule_sets),
        )
    return rule_sets.get(name, ())


def parse_rule_file(text: str) -> tuple[UrlRule, ...]:
    """Parse `+pattern` and `-pattern` lines into rules numbered by line; skip `#` comment lines."""
    rules = []
    for line_no, line in enumerate(map(str.strip, text.splitlines()), start=1):
        if line.startswith(("+", "-")):
            rules.append(UrlRule(line_no, line[0] == "+", line[1:]))
        elif line and not line.startswith("#"):
            raise ValueError(f"rule line {line_no} starts with neither + nor -")
    return tuple(rules)


def _validate_patterns(spark: SparkSession, rules: list[UrlRule]) -> None:
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for rule in rules:
        try:
            compile_pattern(rule.regex)
        except PySparkException as error:
            raise ValueError(
                f"rule {rule.rule_no} has an invalid pattern: {rule.regex}"
            ) from error
