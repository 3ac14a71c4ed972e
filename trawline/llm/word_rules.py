"""Text normalisation and pre-tokenization as configured by a tokenizer file."""

import json
import unicodedata

import regex

# The word pattern of a byte-level pre-tokenizer.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZERS = [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}]
_IRREGULAR_WHITESPACE = regex.compile(r"\s{2,}|[^\S ]")
_WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}\p{Cn}]")
_NON_LATIN = regex.compile(r"[^\x00-\u021f\ud800]")
# A lone surrogate, which cannot appear in valid UTF-8 text.
_SEPARATOR = "\ud800"


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return "".join(
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


class ByteLevelPreTokenizer:
    """Applies the normaliser and pre-tokenizer defined in a byte-level tokenizer file."""

    def __init__(self, spec: dict) -> None:
        self._normalizers = _steps(spec["normalizer"], "normalizers")
        if any(step not in _NORMALIZERS for step in self._normalizers):
            raise ValueError(f"unsupported normalizer: {spec['normalizer']}")
        self._words = regex.compile(_get_word_pattern(spec["pre_tokenizer"]))
        rules = {key: spec[key] for key in ("normalizer", "pre_tokenizer")}
        self._rules = json.dumps(
            rules | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def words(self, segments: list[str]) -> list[list[str]]:
        """Normalise each text segment and split it into words."""
        if not segments:
            return []
        joined = _SEPARATOR.join(segments)
        words = list(
            map(self._words.findall, self._normalize(joined).split(_SEPARATOR))
        )
        if sensitive_chars := set(
            filter(_is_unicode_version_sensitive, set(_NON_LATIN.findall(joined)))
        ):
            self._redo_with_library_tables(segments, sensitive_chars, words)
        return words

    def _normalize(self, text: str) -> str:
        for step in self._normalizers:
            if step == _COLLAPSE_WHITESPACE:
                text = _IRREGULAR_WHITESPACE.sub(" ", text)
            elif step["type"] == "Lowercase":
                # Match per-character lowercasing: a word-final sigma must not take its final form.
                text = text.replace("Σ", "σ").lower()
            else:
                text = unicodedata.normalize(step["type"], text)
        return text

    def _redo_with_library_tables(
        self, segments: list[str], sensitive_chars: set[str], words: list
    ) -> None:
        """Re-split segments containing `sensitive_chars` with `tokenizers`, updating `words`.

        The library's Unicode tables differ in version from Python's, and the tokenizer file's ids
        depend on them.
        """
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._rules)
        for index, segment in enumerate(segments):
            if not sensitive_chars.isdisjoint(segment):
                normalized = (
                    tokenizer.normalizer.normalize_str(segment)
                    if self._normalizers
                    else segment
                )
                words[index] = [
                    word.translate(_CHAR_TO_BYTE).encode("latin-1").decode()
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]


def bytes_of(token: str) -> bytes:
    """Convert a token from the byte-level alphabet to bytes, falling back to its UTF-8 encoding."""
    if all(ord(char) in _CHAR_TO_BYTE for char in token):
        return token.translate(_CHAR_TO_BYTE).encode("latin-1")
    return token.encode()


def _is_unicode_version_sensitive(character: str) -> bool:
    """Check whether the character's category, case or combining order may vary by Unicode version."""
    is_new = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_new and bool(_WORD_CHARACTER.match(character))


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
