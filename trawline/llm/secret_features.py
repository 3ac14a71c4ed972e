"""Feature extraction for the secret scanner's false-positive filter."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rint,
)

# Words that are common in identifiers, paths and placeholders, but not in random keys.
DICTIONARY = """
    access account address admin and api app application array assets auth base before blog buffer
    build cache change check class client code common component config connection content context
    controller count create data database date default demo docs download dummy element enter env
    error event example factory fake false field file filter for format from function get handler
    header here home host html http image index info input insert item java json key lib list load
    local login main manager max message model module name new news none null number object option
    output page param password path placeholder private product project property provider public
    query read redacted replace request required resource response result sample script secret
    server service session set setting size source src state static status store string system
    table template test text the this time todo token true type undefined update url user util
    value version view with write your
""".split()

# Key prefixes used by well-known issuers.
_ISSUER_PREFIX = (
    r"(?<![^\s=:])(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|hf_"
    r"|npm_|pypi-|SG\.|eyJ|----[- ]BEGIN)"
)
SECRET_KEYWORD = (
    r"(?i)pass(?:word|wd|phrase|\b)|pwd|secret(?!ar[iy])|token(?!i[sz][aei])|credential|bearer"
    r"|auth\b|key\b"
)
_PASSWORD_KEYWORD = r"(?i)pass|pwd|secret(?!ar[iy])|identified"
_BENIGN_KEYWORD = (
    r"(?i)sha\d*\b|md5|commit|checksum|digest|hash|revision|etag|integrity|version|base64|public"
    r"|(?:\b|_|uu|gu)id\b|example|sample|dummy|fake|placeholder"
)
_LAST_WORD = r"(?i)(\w++)(?: is| by|\W++value)?\W*+$"
# Placeholder values, and code expressions that compute or look up a secret.
_PLACEHOLDER = (
    r"(?i)^\W*+(?:null|none|nil|true|false|yes|no|todo|str|string|int|bool|required|optional"
    r"|redacted|changeme|placeholder|example|dummy|password|secret|token|x++)?\W*+$"
    r"|your[-_ ]|[-_ ]here\W*+$"
)
_CODE = r"^(?:[A-Za-z_.]{3,}+[(\[]|[A-Za-z_]++\.[A-Za-z_.]++\W*+$|\$[{(]|\$[A-Z_]++\W*+$|[<{])"
_NAME_IN_SENTENCE = r"""\p{L} \p{L}++(?:(?::| is) | by ["']?)$"""
_USER_FLAG = r" (?:-u|--user) \S+:$"
_SETTINGS_PATH = (
    r"(?i)\.(?:env|ini|pem|properties|toml|ya?ml)\b|config|credential|secret|setting"
)
_SAMPLE_PATH = (
    r"(?i)test|example|sample|fixture|\bdocs?\b|readme|lock|\.(?:sum|svg|map)$"
)
_RATIO_ROUNDING_STEPS = 50


def extract_secret_features(
    path: Column, before: Column, value: Column, after: Column
) -> Column:
    """Build a feature array from a candidate `value`, its surrounding text and its file path.

    All arguments must be non-null. Ratios are rounded to avoid overfitting to individual findings.
    """
    length = greatest(F.length(value), lit(1))

    def rounded_ratio(count: Column) -> Column:
        return rint(count / length * _RATIO_ROUNDING_STEPS) / _RATIO_ROUNDING_STEPS

    def match_rate(pattern: str) -> Column:
        return rounded_ratio(regexp_count(value, lit(pattern)))

    def coverage(pattern: str) -> Column:
        return rounded_ratio(length - F.length(regexp_replace(value, pattern, "")))

    last_word = regexp_extract(before, _LAST_WORD, 1)
    is_url_password = before.rlike(r"://[^\s/]*:$") & after.startswith("@")
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = {
        "length": length,
        "letter_digit_transitions": match_rate(r"\d(?=\p{L})|\p{L}(?=\d)"),
        "case_transitions": match_rate(r"\p{Ll}(?=\p{Lu})"),
        "vowel_transitions": match_rate(r"(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "separator_transitions": match_rate(r"[\p{L}\d](?=[-_./])"),
        "symbol_transitions": match_rate(r"[\p{L}\d](?=[!#$%&*@^+?;])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digit_coverage": coverage(r"\d+"),
        "dictionary_coverage": coverage(f"(?i){dictionary_pattern}"),
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "sample_path": path.rlike(_SAMPLE_PATH),
        "named_secret": last_word.rlike(SECRET_KEYWORD),
        "named_password": last_word.rlike(_PASSWORD_KEYWORD),
        "named_harmless": last_word.rlike(_BENIGN_KEYWORD),
        "secret_word_before": before.rlike(SECRET_KEYWORD),
        "harmless_word_near": concat_ws(" ", before, after).rlike(_BENIGN_KEYWORD),
        "after_user": is_url_password | before.rlike(_USER_FLAG),
        "after_scheme": before.rlike(r"(?:Basic|Bearer) $"),
        "after_flag": before.rlike(r"""--[\w-]++[ =]["']?$"""),
        "enclosed": before.rlike(r"""["'`>]$"""),
        "after_spaced_equals": before.endswith(" = "),
        "name_in_sentence": before.rlike(_NAME_IN_SENTENCE),
        "words_follow": after.rlike(r"^,? \p{L}"),
        "plain_word": value.rlike(r"^\p{L}\p{Ll}*+[.!?]?$"),
        "blanks": regexp_count(value, lit(" ")),
        "stand_in": value.rlike(_PLACEHOLDER),
        "code": value.rlike(_CODE),
    }
    return array(*[feature.cast("double") for feature in features.values()])
