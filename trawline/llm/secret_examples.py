"""Synthetic training data for a corpus that has no labelled findings yet.

Each example is generated by randomly filling a pattern, so none is a real credential. In a pattern,
`{hex*8}` expands to eight samples from the `hex` pool.
"""

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    pmod,
    size,
    substring_index,
    transform,
    xxhash64,
)

from trawline.llm.literals import nested_literal
from trawline.llm.secret_features import DICTIONARY

_ONSETS = "b ch d f g h k l m n p pf qu r s sch st t th v w z".split()
_RHYMES = "a al an au e ea eit en er es i ich in ing ion o on or ou u ung ent".split()
_POOLS = {
    "hex": list("0123456789abcdef"),
    "HEX": list("0123456789ABCDEF"),
    "digit": list(string.digits),
    "LETTER": list(string.ascii_uppercase),
    "letter": list(string.ascii_letters),
    "base32": list(string.ascii_uppercase + "234567"),
    "base62": list(string.ascii_letters + string.digits),
    "base64": list(string.ascii_letters + string.digits + "+/"),
    "symbol": list("!#$%*+&?@(^;~"),
    "weak": "admin root guest default public manager master welcome letmein qwerty dragon".split(),
    "name": "password secret token key passphrase".split(),
    "word": DICTIONARY,
    "Word": [word.title() for word in DICTIONARY],
    "WORD": [word.upper() for word in DICTIONARY],
    "syllable": _RHYMES
    + _ONSETS
    + [onset + rhyme for onset in _ONSETS for rhyme in _RHYMES[::3]],
}
_POOLS["Syllable"] = [syllable.title() for syllable in _POOLS["syllable"]]
_POOLS["SYLLABLE"] = [syllable.upper() for syllable in _POOLS["syllable"]]

_ISSUED_KEYS = """
    AKIA{base32*16} AIza{base62*35} ghp_{base62*36} glpat-{base62*20} sk_live_{base62*24}
    sk-{base62*48} hf_{base62*34} xoxb-{digit*12}-{digit*12}-{base62*24}
    AKIA{LETTER*16} ASIA{LETTER*16} glpat-{letter*20} eyJ{base62*33}.eyJ{base62*60}.{base62*43}
""".split() + [
    "-----BEGIN PRIVATE KEY-----\n{base64*64}\n{base64*64}\n-----END PRIVATE KEY-----",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: {Word} {word}\n\n{base64*64}\n={base64*4}\n"
    "-----END PGP PRIVATE KEY BLOCK-----",
]
_RANDOM_STRINGS = """
    {hex*24} {hex*32} {hex*40} {hex*64} {HEX*32} {HEX*40} {base62*20} {base62*32} {base64*40}
    {base32*26} {hex*8}-{hex*4}-{hex*4}-{hex*4}-{hex*12}
""".split()
_PASSWORDS = """
    {base62*9}{digit} {base62*14}{digit*2} {base62*5}{symbol}{base62*4}{digit}{symbol}
    {Syllable}{digit}{syllable}{digit}{syllable}{symbol}{digit}
    {Syllable}{syllable*3}{digit*3}{symbol}
    {base62*2}{digit}{symbol}{base62*3}{symbol}{base62*4}{symbol}{base62*3}
""".split()
_SHORT_PASSWORDS = """
    {syllable*2}{digit} {Syllable}{digit*3} {base62*5}{digit} {syllable}{symbol}{digit*2}
""".split()
_PHRASES = [
    "{syllable*2}",
    "{syllable*2} {syllable*3}",
    "{syllable*3} {syllable*2} {syllable*3} {syllable*2}",
    "{Syllable} {syllable*2} {word} {syllable*2} {syllable*2}",
]
_SETTINGS = [
    *"null None true false TODO password {digit} *** xxx ... ${WORD} [] {} str <{word}>".split(),
    "enter your {word} here",
    "{Word} {word} is required",
]
_WORDS = [
    "{word}",
    "{syllable*2}",
    "{syllable*4}",
    "{syllable*3}.",
    "{Syllable}{syllable*2}",
]
_NUMBERS = ["{digit}", "{digit*2}", "{digit*4}", "{digit*4}.", "{digit}-{digit*2}"]
_CODE = """
    get_{word}({word}) {word}.{word}({word}) {word}['{word}'] os.environ["{WORD}_{WORD}"]
    self.{word} None): {word}) $({word}) {{{word}_{word}}} {syllable*3}{Word}()
""".split()
_PLACEHOLDERS = """
    YOUR_{WORD}_KEY_HERE your-{word}-token-here ${{WORD}_{WORD}} {word}.{word}.{WORD}_{WORD}
    get{Word}{Word} {word}_{word}_{word} xxxxxxxxxxxxxxxxxxxxxxxx ************ 00000000000000000000
    changeme placeholder {word}{word}{word} ghp_xxxxxxxxxxxxxxxxxxxxxxxx
    sk-your-{word}-key-goes-here
""".split()
_PLAIN_STRINGS = """
    {syllable*4} {syllable*8} {syllable*11} {Syllable}{syllable*8} {SYLLABLE*8} {syllable*4}.
    {Word*5} {word}{Word*3}{digit*2} {WORD}_{WORD}_{WORD}_{WORD}
    {word}/{word}/{word}/v{digit}/{word}
    {syllable*3}-{syllable*2}-{syllable*3}-{digit*4} com/{syllable*3}/{digit*4}/{syllable*3}
    {digit*4}-{digit*2}-{digit*2} {digit*3}-{digit*3}-{digit*4} {digit*22}
    {digit}.{digit*2}.{digit*4} {syllable*3}.{syllable*2}{digit*2} {syllable*4}{digit*3}
    ------------------------
""".split()

# Patterns for the text around a value; "…" marks the value's position.
_SECRET_CONTEXTS = [
    'token = "…"\n',
    '{syllable*3} api_key = "…" {syllable*2}',
    "export {WORD}_SECRET=…\n",
    "{WORD}_TOKEN='…'",
    '"client_secret": "…", "{word}"',
    "{word}:\n  password: …\n",
    "Authorization: Bearer …\n",
    "/{word}?access_token=…&{word}_id=",
    "id = {digit*4}\nsecret_access_key = …\n",
    "the {word} key is … and {syllable*2}",
]
_PASSWORD_CONTEXTS = [
    'password = "…"\n',
    "{WORD}_PWD='…'",
    '"passphrase": "…", "{word}"',
    'secret: "…"',
]
_SETTING_CONTEXTS = [
    "{WORD}_PASSWORD=…\n",
    "{word}:\n  password: …\n",
    "<password>…</password>",
]
_ARGUMENT_CONTEXTS = [
    "{word} --password …",
    "--{word}-token … --{word}",
    "{word} --secret=… {word}",
]
_STATEMENT_CONTEXTS = [
    "{word}('{WORD}_PASSWORD', '…');",
    '{word}.set{Word}("{word}.{name}", "…")\n',
    "USER {word} IDENTIFIED BY '…';",
    "{word} WITH PASSWORD '…';\n",
    "login {syllable*2} password …\n",
    "ENV {WORD}_SECRET …\n",
    "name: {WORD}_{name}\n    value: …\n",
]
_USER_FLAG_CONTEXTS = [
    "{word} -u {syllable*2}:… https://{word}",
    "{word} --user {word}:… {word}",
]
_BASIC_AUTH_CONTEXTS = [
    "Authorization: Basic …\n",
    "-H 'Authorization: Basic …' {word}",
    "Basic …",
]
_VARIABLE_CONTEXTS = ["{name} = …\n", "{word}({name}=…, {word})", "self.{name} = …\n"]
_SENTENCE_CONTEXTS = [
    "{Syllable} {name}: … {syllable*2} {word}.",
    "{syllable*2} {name} is … {syllable*3}",
    "{Word} {name} is …",
]
_REPORT_CONTEXTS = [
    "{syllable*2} identified by '…' {syllable*2}",
    '{word} identified by "…", {word}',
]
_COUNT_CONTEXTS = [
    "{syllable*2} password … {syllable*2}",
    "{syllable*3} identified by … {word}",
]
_AUTH_SCHEME_CONTEXTS = [
    "{syllable*2} Basic … {syllable*2}",
    "Bearer … {word} {syllable*2}",
]
_LOOKUP_CONTEXTS = [
    '{word}_key = "…"\n',
    '"key": "…", "{word}"',
    "{syllable*3} token: … {syllable*2}",
]
_URL_PASSWORD_CONTEXTS = [
    "postgres://{word}:…@{syllable*3}.invalid/",
    "https://{syllable*3}:…@{word}.invalid",
]
_IDENTIFIER_CONTEXTS = [
    "commit …\nAuthor: {Syllable}",
    "fix the token {word} in commit … {syllable*2}",
    "sha256:… {word}",
    'checksum = "…"\n',
    '"{word}_id": "…", "{word}"',
    'ETag: "…"\n',
    "md5 … {word}.zip",
    "uuid=…&{word}=",
    'public_key = "…"',
]
_PROSE_CONTEXTS = [
    "{syllable*3} {syllable*2} … {syllable*3} {syllable}",
    "{syllable*2}.\n…, {word}",
    "…",
]
_FIELD_CONTEXTS = [
    "{Syllable}{syllable*2}: … {syllable*3}",
    '{word} = "…"\n',
    "{word}.example.… {word}",
]

_SECRET_PATHS = [
    "",
    "",
    "",
    ".env",
    "config/{word}.yml",
    "src/{word}.py",
    "{word}{digit}",
]
_BENIGN_PATHS = [
    *_SECRET_PATHS,
    "docs/{word}.md",
    "tests/{word}.py",
    "package-lock.json",
]
_SAMPLE_PATHS = ["tests/fixtures/{word}.json", "examples/{word}.py", "docs/{word}.md"]

# Each spec is (label, value patterns, context patterns, path patterns).
_EXAMPLE_SPECS = [
    (1, _ISSUED_KEYS, _SECRET_CONTEXTS + _IDENTIFIER_CONTEXTS, _BENIGN_PATHS),
    (1, _ISSUED_KEYS, _PROSE_CONTEXTS + _FIELD_CONTEXTS, _SECRET_PATHS),
    (1, _RANDOM_STRINGS, _SECRET_CONTEXTS, _SECRET_PATHS),
    (
        1,
        _RANDOM_STRINGS + _PASSWORDS,
        _SECRET_CONTEXTS + _URL_PASSWORD_CONTEXTS,
        _SECRET_PATHS,
    ),
    (1, _PASSWORDS, _SECRET_CONTEXTS + _URL_PASSWORD_CONTEXTS, _SECRET_PATHS),
    (
        1,
        _SHORT_PASSWORDS,
        _PASSWORD_CONTEXTS + _SECRET_CONTEXTS[:6] + _URL_PASSWORD_CONTEXTS,
        _SECRET_PATHS,
    ),
    (1, _PHRASES, _PASSWORD_CONTEXTS, _SECRET_PATHS),
    (
        1,
        ["{weak}"],
        _PASSWORD_CONTEXTS + _SETTING_CONTEXTS + _URL_PASSWORD_CONTEXTS,
        _SECRET_PATHS,
    ),
    (
        1,
        _PASSWORDS + _SHORT_PASSWORDS,
        _SETTING_CONTEXTS + _ARGUMENT_CONTEXTS + _SENTENCE_CONTEXTS,
        _SECRET_PATHS,
    ),
    (
        1,
        ["{base64*16}", "{base64*19}=", "{base64*26}=="],
        _BASIC_AUTH_CONTEXTS,
        _SECRET_PATHS,
    ),
    (
        1,
        _PASSWORDS + _RANDOM_STRINGS[6:9],
        _STATEMENT_CONTEXTS + _USER_FLAG_CONTEXTS,
        _SECRET_PATHS,
    ),
    (0, _NUMBERS, _COUNT_CONTEXTS + _USER_FLAG_CONTEXTS, _BENIGN_PATHS),
    (0, _WORDS + _PHRASES, _REPORT_CONTEXTS, _BENIGN_PATHS),
    (
        0,
        _WORDS,
        _SENTENCE_CONTEXTS + _AUTH_SCHEME_CONTEXTS + _LOOKUP_CONTEXTS,
        _BENIGN_PATHS,
    ),
    (0, _CODE + _WORDS[:1], _VARIABLE_CONTEXTS, _BENIGN_PATHS),
    (
        0,
        _SETTINGS + _PLACEHOLDERS,
        _SETTING_CONTEXTS + _ARGUMENT_CONTEXTS + _BASIC_AUTH_CONTEXTS,
        _BENIGN_PATHS,
    ),
    (0, _SETTINGS, _PASSWORD_CONTEXTS + _SECRET_CONTEXTS, _BENIGN_PATHS),
    (0, _SETTINGS + _PHRASES, _LOOKUP_CONTEXTS, _BENIGN_PATHS),
    (0, _RANDOM_STRINGS, _IDENTIFIER_CONTEXTS + _PROSE_CONTEXTS, _BENIGN_PATHS),
    (
        0,
        _PLACEHOLDERS,
        _SECRET_CONTEXTS + _URL_PASSWORD_CONTEXTS,
        _BENIGN_PATHS + _SAMPLE_PATHS,
    ),
    (0, _PLAIN_STRINGS, _PROSE_CONTEXTS + _FIELD_CONTEXTS, _BENIGN_PATHS),
    (
        0,
        _PLAIN_STRINGS + _PLACEHOLDERS,
        _FIELD_CONTEXTS + _IDENTIFIER_CONTEXTS + _PROSE_CONTEXTS,
        _BENIGN_PATHS,
    ),
]
_PATTERNS_TYPE = "array<array<string>>"
_EXAMPLE_SPEC_TYPE = f"struct<label: int, value: {_PATTERNS_TYPE}, around: {_PATTERNS_TYPE}, path: {_PATTERNS_TYPE}>"


def generate_synthetic_findings(
    spark: SparkSession, count: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate findings with `path`, `before`, `value`, `after` and `label` (1 for secrets)."""
    specs = [
        {"label": label}
        | {
            field: list(map(_split_pattern, patterns))
            for field, patterns in zip(
                ("value", "around", "path"), field_patterns, strict=True
            )
        }
        for label, *field_patterns in _EXAMPLE_SPECS
    ]
    pools = {f"{{{name}}}": pool for name, pool in _POOLS.items()}
    pools = nested_literal(pools, "map<string,array<string>>")
    spec = nested_literal(specs, f"array<{_EXAMPLE_SPEC_TYPE}>")[
        (col("id") % len(specs)).cast("int")
    ]

    def choose_by_hash(choices: Column, *salts: Column) -> Column:
        return choices[
            pmod(xxhash64("id", lit(seed), *salts), size(choices)).cast("int")
        ]

    def generate_field(field: str) -> Column:
        def expand_token(token: Column, index: Column) -> Column:
            return choose_by_hash(
                coalesce(pools[token], array(token)), lit(field), index
            )

        return array_join(
            transform(choose_by_hash(spec[field], lit(field)), expand_token), ""
        )

    return spark.range(count).select(
        generate_field("path").alias("path"),
        substring_index(generate_field("around"), "…", 1).alias("before"),
        generate_field("value").alias("value"),
        substring_index(generate_field("around"), "…", -1).alias("after"),
        spec["label"].alias("label"),
    )


def _split_pattern(pattern: str) -> list[str]:
    """Split a pattern into literals and `{pool}` tokens, expanding `{pool*n}` to n tokens."""
    expanded = re.sub(r"\{(\w+)\*(\d+)\}", lambda m: f"{{{m[1]}}}" * int(m[2]), pattern)
    return [token for token in re.split(r"(\{\w+\})", expanded) if token]
