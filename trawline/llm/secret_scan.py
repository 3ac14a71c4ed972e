"""Detect and mask credentials in text using only built-in Spark functions.

A regex extracts candidates: private key blocks, assigned values and long unbroken strings. Most are
false positives, such as checksums, identifiers, placeholders and long words. A random forest
trained on labelled findings filters these out by length, character transitions, dictionary
coverage, path and neighbouring words. Scanning is row-local and requires no shuffle.

The regex matches every private key block from BEGIN to END, passwords in URLs or after `-u user:`,
values after `Basic` or `Bearer`, and every non-empty value whose name has a keyword such as
"password", "secret" or "token" in its last 40 characters. Such a value may appear in an assignment,
after a `--flag`, in an XML element, in a `value` field next to the name, as the call argument after
the quoted name, or after "is". If unquoted, it extends to the next whitespace, whatever symbols it
contains; only a closing quote, comma or semicolon, a closing tag and a following `&name=` are
excluded. A mask may therefore cover slightly more than the secret. Known limitations:

- Other values and standalone strings must meet the minimum lengths of `build_candidate_pattern`.
- A value must be on the same line as its name or the `value` key.
- A URL password is limited to 256 characters.
- A value separated only by a space from "password", "identified by" or a name like `API_TOKEN` must
  be quoted or contain a digit; otherwise every sentence about passwords would have to be scored.
- A quoted URL is not itself a candidate; only the candidates inside it are matched.
- A key block with no END marker is matched up to its last line of at least 16 characters.

Edge cases: a null text has no candidates and stays null, and a null path is treated as empty. Rows
are scanned independently, texts of any length are read in full, and empty input produces no rows.
An existing column with the output name is overwritten; all others pass through. In training,
findings are deduplicated, and those with a null value or a label other than 0 or 1 are ignored. A
model trained on no data masks every candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trawline.functions.arrays import bind, make_struct
from trawline.llm.random_forest import RandomForest, fit_forest
from trawline.llm.secret_features import SECRET_KEYWORD, extract_secret_features

_CONTEXT_CHARS = 40
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY[A-Z ]*+-----?"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!---[- ](?:BEGIN|END) ))*+----[- ]END {_KEY_LABEL}"
_KEY_BREAK = r"(?:\s|\\[rn])++"
_TRUNCATED_KEY = (
    rf"(?:{_KEY_BREAK}[\w-]++: [^\n\\]*+)*+(?:{_KEY_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
)
_KEY_BLOCK = f"----[- ]BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"

_NAME_END = r"""["']?+\]?+[ \t]*+"""
_ASSIGNMENT = r"(?>:=|=>|[:=])[ \t]*+"
_UNQUOTED_CHAR = r"""(?:[^\s"'`,;:=<>@&?()]|@(?![\w-]++[.:/]))"""
_QUOTED = "|".join(rf"{q}(?!\w+://)(?:\\.|[^{q}\n])++(?={q})" for q in "\"'")
# Text with whitespace between two backticks is usually prose between two inline code spans.
_IN_BACKTICKS = r"`(?!\w+://)[^`\s]++(?=`)"
_VALUE_END = r"""[&;,][A-Za-z_-]++=|["'`,;][]"'`,;)}/>]{0,8}+(?!\S)|,["']\w++["']|</"""
_ANY_VALUE = rf"""(?:{_QUOTED}|{_IN_BACKTICKS}|(?!//|["'=])(?:(?!{_VALUE_END})\S)++)"""

# Match names by lookbehind only, since a long name has already been consumed as a standalone string.
# Each pattern starts with a cheap check because it is tried at every position in the text.
_SECRET_NAME = rf"(?:{SECRET_KEYWORD})[\w-]{{0,{_CONTEXT_CHARS}}}"
_AFTER_NAME = (
    rf"(?<={_SECRET_NAME})|(?<=value)(?<={_SECRET_NAME}\W{{1,{_CONTEXT_CHARS}}}value)"
)
_ASSIGNED_VALUE = (
    rf"(?<=\w)(?={_NAME_END}[:=])(?:{_AFTER_NAME}){_NAME_END}{_ASSIGNMENT}{_ANY_VALUE}"
)
_NEXT_ARGUMENT = rf"""["'],(?<=\(["'][\w.-]{{1,{2 * _CONTEXT_CHARS}}}..)(?<={_SECRET_NAME}..) *+(?:{_QUOTED})"""
_USER_FLAG = (
    rf""":(?<= (?:-u|--user) ["']?[\w.@+-]{{1,{_CONTEXT_CHARS}}}:){_ANY_VALUE}"""
)
_XML_ELEMENT_VALUE = rf">(?=[^<>\n]++</)(?<={_SECRET_NAME}>)[^<>\n]++"
_URL_PASSWORD = (
    rf":(?=[^\s@]{{1,256}}+@)(?!\d++[/?#])(?<=://[\w.%+-]{{0,{_CONTEXT_CHARS}}}:)"
    r"""(?:[^\s/"']{1,256}|[^\s@]++)(?=@)"""
)
_NAME_BEFORE_SPACE = (
    "Basic|Bearer|(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|identified by)"
)
_IMPLICIT_ASSIGNMENT = r"""(?<=(?i:password|passwd|identified by) |_[A-Z]{3,10} ) *+(?=["']|[^\s\d:=]*+\d)"""
_VALUE_AFTER_SPACE = (
    rf" (?<=(?i:[cdenrsty]) )(?<=(?:{_NAME_BEFORE_SPACE}) )"
    rf"(?:is |(?<=Basic |Bearer |--[\w-]{{0,{_CONTEXT_CHARS}}} ) *+(?!-)|{_IMPLICIT_ASSIGNMENT}){_ANY_VALUE}"
)
_VALUE_PREFIX = f"""^(?:(?:{_NAME_END}{_ASSIGNMENT}|["'], *+| ++(?:is )?)["'`]?|>)?"""


def build_candidate_pattern(
    min_value_chars: int = 8, min_string_chars: int = 20
) -> str:
    """Build the candidate regex. The minimum lengths apply to candidates with no secret indicator."""
    quantifier = f"{{{min_value_chars},}}+"
    generic_value = rf"""["'](?!\w+://)[^\s"']{quantifier}(?=["'])|(?!//){_UNQUOTED_CHAR}{quantifier}"""
    standalone_string = (
        rf"(?<![\w+/-])[\w+/-]{{{min_string_chars},}}+(?:\.[\w-]{{16,}}+){{0,2}}"
    )
    secret_patterns = (
        _KEY_BLOCK,
        _ASSIGNED_VALUE,
        _NEXT_ARGUMENT,
        _URL_PASSWORD,
        _USER_FLAG,
        _XML_ELEMENT_VALUE,
        _VALUE_AFTER_SPACE,
    )
    return "|".join(
        [*secret_patterns, f"{_ASSIGNMENT}(?:{generic_value})", standalone_string]
    )


CANDIDATE_PATTERN = build_candidate_pattern()


def fit_secret_model(
    findings: DataFrame, max_rows: int = 100_000, **forest_params: int
) -> RandomForest:
    """Fit a random forest on at most `max_rows` labelled findings, sampled by hash.

    Each finding has a `path`, a `value`, the text `before` and `after` the value, and a `label` of
    1 for a secret or 0 otherwise. Use `candidates` to extract findings for labelling.
    """
    path, before, after = (
        coalesce(name, lit("")) for name in ("path", "before", "after")
    )
    input_columns = [path, _trailing_context(before), col("value"), _head(after)]
    column_names = ["path", "before", "value", "after"]
    valid_findings = findings.filter(col("label").isin(0, 1) & col("value").isNotNull())
    valid_findings = (
        valid_findings.select(*input_columns, col("label").cast("int"))
        .toDF(*column_names, "label")
        .distinct()
    )
    features = extract_secret_features(*map(col, column_names)).alias("features")
    num_partitions = findings.sparkSession.sparkContext.defaultParallelism
    sample = (
        valid_findings.withColumn("key", xxhash64("*")).orderBy("key").limit(max_rows)
    )
    rows = sorted(
        sample.repartition(num_partitions).select("key", features, "label").collect()
    )
    return fit_forest(
        [row.features for row in rows], [row.label for row in rows], **forest_params
    )


def candidates(text: Column, pattern: str = CANDIDATE_PATTERN) -> Column:
    """Extract candidate secrets as structs of `start`, `before`, `value` and `after`."""
    return bind(_split_by_pattern(text, pattern), _extract_candidates)


def scan_secrets(
    docs: DataFrame,
    model: RandomForest,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
    text_column: str = "text",
    path_column: str | None = None,
    output: str = "secrets",
    pattern: str = CANDIDATE_PATTERN,
) -> DataFrame:
    """Add a struct column with `n_candidates`, the `findings` and the `masked` text.

    A finding is a candidate whose `score` is at least the threshold. It has a zero-based `start` in
    code points and a `length`, but omits the value so that reporting findings cannot leak secrets.
    """
    text = col(text_column)
    path = (
        coalesce(col(path_column).cast("string"), lit("")) if path_column else lit("")
    )

    def score_candidate(candidate: Column) -> Column:
        score = model.score(
            extract_secret_features(
                path, candidate["before"], candidate["value"], candidate["after"]
            )
        )
        return make_struct(
            start=candidate["start"], length=length(candidate["value"]), score=score
        )

    def build_result(cut: Column, predictions: Column) -> Column:
        def mask_match(match: Column, prediction: Column) -> Column:
            masked = concat(
                left(match, length(match) - prediction["length"]), lit(mask)
            )
            return when(prediction["score"] >= threshold, masked).otherwise(match)

        masked_matches = zip_with(cut["hits"], predictions, mask_match)
        segments = zip_with(
            cut["gaps"], masked_matches, lambda gap, match: concat_ws("", gap, match)
        )
        return make_struct(
            n_candidates=size(predictions).cast("long"),
            findings=F.filter(
                predictions, lambda prediction: prediction["score"] >= threshold
            ),
            masked=when(text.isNotNull(), array_join(segments, "")),
        )

    def score_and_mask(cut: Column) -> Column:
        return bind(
            transform(_extract_candidates(cut), score_candidate),
            lambda predictions: build_result(cut, predictions),
        )

    # Wrap the scan in a single-row generator so it runs once, however many of its fields are used.
    return docs.withColumn(
        output,
        explode_outer(F.array(bind(_split_by_pattern(text, pattern), score_and_mask))),
    )


def _split_by_pattern(text: Column, pattern: str) -> Column:
    """Split text into its n regex matches (`hits`) and the n + 1 segments around them (`gaps`)."""
    text = coalesce(text, lit(""))

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(F.array(text))
        return make_struct(hits=matches, gaps=gaps)

    return bind(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _extract_candidates(cut: Column) -> Column:
    matches, gaps = cut["hits"], cut["gaps"]

    def build_candidate(end: Column, i: Column) -> Column:
        value = regexp_replace(matches[i], _VALUE_PREFIX, "")
        # Collapse alignment whitespace so it cannot push the name out of the context window.
        prefix = regexp_replace(
            regexp_extract(matches[i], _VALUE_PREFIX, 0), r"[ \t]+", " "
        )
        return make_struct(
            start=end - length(value),
            before=_trailing_context(
                concat_ws("", get(matches, i - 1), gaps[i], prefix)
            ),
            value=value,
            after=_head(concat_ws("", gaps[i + 1], get(matches, i + 1))),
        )

    segment_lengths = transform(
        matches, lambda match, i: length(gaps[i]) + length(match)
    )
    return transform(_prefix_sums(segment_lengths), build_candidate)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the stride on each pass to keep long arrays cheap."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def inclusive_scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, add_stride)

    return bind(values, inclusive_scan)


def _head(text: Column) -> Column:
    return left(text, lit(_CONTEXT_CHARS))


def _trailing_context(text: Column) -> Column:
    return right(text, lit(_CONTEXT_CHARS))
