"""Detect license names and license texts in full documents, even when edited or reflowed.

A single suffix automaton is built from the words of all templates. Streaming a text through it
yields the longest template match ending at each word. Long matches that occur in the same order in
both the text and a template are chained into a span, which covers a fraction of that template.
Runtime is linear in the text length regardless of the number of templates, and there is no shuffle.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Word positions
are zero-based.

Edge cases: a null text is treated as empty, with no words or spans. Each row is scanned
independently, and texts are never truncated. An existing column with the output name is replaced;
all others pass through. Empty input returns no rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trawline.llm.batches import (
    apply_arrow_udf,
    from_utf8_buffers,
    to_utf8_buffers,
    whole_text,
)
from trawline.llm.license_texts import TEMPLATES, LicenseTemplate
from trawline.llm.suffix_automaton import SuffixAutomaton
from trawline.llm.words import split_words

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
        "n_matched": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class _Match(NamedTuple):
    """A match of `length` words, with exclusive ends `end` (text) and `upto` (template)."""

    end: int
    upto: int
    length: int


class _MatchChain(NamedTuple):
    """Chained matches of `covered` template words in the text range [`first_word`, `end_word`)."""

    covered: int
    first_word: int
    end_word: int
    template: int


def scan_licenses(
    docs: DataFrame,
    scanner: "LicenseScanner | None" = None,
    text_column: str = "text",
    output_column: str = "licenses",
) -> DataFrame:
    """Add a struct column with each text's `n_words` and its license `spans`, in text order.

    Each span has `first_word`, an exclusive `end_word`, the `template` index and its `label`, and
    the fraction (`coverage`) and count (`n_matched`) of template words matched.
    """
    scan = (scanner or LicenseScanner()).scan
    text = whole_text(text_column)
    return docs.withColumn(
        output_column, apply_arrow_udf(docs.sparkSession, scan, _SCAN_RESULT_TYPE, text)
    )


class LicenseScanner:
    """Match texts against license templates of two or more words using a suffix automaton.

    A template of up to `max_name_words` words is treated as a name, and every exact occurrence is
    reported. For longer templates, matches of at least `min_match` words are chained across gaps
    of up to `max_gap` words, and a chain must cover at least `min_coverage` of the template. When
    chains overlap, as happens with related licenses, only the best is reported.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        max_name_words: int = 8,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.5,
    ) -> None:
        self._labels = [template.label for template in templates]
        self._name_words = max_name_words
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words, offsets = _tokenize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = np.diff(offsets).tolist()
        if min(self._sizes, default=0) < 2 or min_match < 2:
            raise ValueError("templates and matches need at least two words")
        self._vocabulary = words.unique()
        tokens = self._tokens_of(words)
        self._pairs = np.unique(self._pair_keys(tokens[:-1], tokens[1:]))
        self._automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in pairwise(offsets)]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and license spans of each text."""
        words, offsets = _tokenize_words(texts)
        tokens = self._tokens_of(words)
        runs = defaultdict(list)
        starts, ends = self._promising_runs(tokens, offsets)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        for i, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            runs[i].append((start - int(offsets[i]), tokens[start:end].tolist()))
        spans = [self._spans(runs[i]) if i in runs else [] for i in range(len(texts))]
        columns = [np.diff(offsets), pa.array(spans, pa.list_(_SPAN_TYPE))]
        return pa.StructArray.from_arrays(columns, _SCAN_RESULT_TYPE.names)

    def _tokens_of(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def _pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _promising_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and end offsets of runs in which every bigram occurs in a template.

        Matches outside these runs are at most one word long, so the automaton can skip them.
        """
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[in_vocab + 1] = np.isin(
            self._pair_keys(tokens[in_vocab], tokens[in_vocab + 1]), self._pairs
        )
        continues_run[offsets] = False
        boundaries = np.flatnonzero(continues_run[1:] != continues_run[:-1])
        return boundaries[::2], boundaries[1::2] + 1

    def _spans(self, runs: list[tuple[int, list[int]]]) -> list[tuple]:
        """Build one text's spans from its runs, given as (first word position, tokens) pairs."""
        automaton = self._automaton
        name_chains = []
        matches = defaultdict(list)
        for first_word, tokens in runs:
            matching_stats = pairwise([*automaton.matches(tokens), (0, 0)])
            for end, ((state, length), (_, next_length)) in enumerate(
                matching_stats, first_word + 1
            ):
                for template in automaton.wholes[state]:
                    if (size := self._sizes[template]) <= min(length, self._name_words):
                        name_chains.append(_MatchChain(size, end - size, end, template))
                if length >= max(self._min_match, next_length):
                    for template, template_end in automaton.ends[state]:
                        if self._sizes[template] > self._name_words:
                            matches[template].append(_Match(end, template_end, length))
        chains = [chain for item in matches.items() for chain in self._chains(*item)]
        return sorted(
            (
                start,
                end,
                template,
                self._labels[template],
                covered / self._sizes[template],
                covered,
            )
            for covered, start, end, template in [
                *name_chains,
                *self._best_apart(chains),
            ]
        )

    def _chains(self, template: int, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match, in text order, if it meets `min_coverage`."""
        best: list[_MatchChain] = []
        for match in matches:
            chain = _MatchChain(
                match.length, match.end - match.length, match.end, template
            )
            for prev in range(len(best) - 1, -1, -1):
                deltas = match.end - matches[prev].end, match.upto - matches[prev].upto
                if deltas[0] > match.length + self._max_gap:
                    break
                if min(deltas) > 0 and deltas[1] <= match.length + self._max_gap:
                    covered = best[prev].covered + min(match.length, *deltas)
                    chain = max(
                        chain, best[prev]._replace(covered=covered, end_word=match.end)
                    )
            best.append(chain)
        return (
            c for c in best if c.covered >= self._min_coverage * self._sizes[template]
        )

    def _best_apart(self, chains: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Greedily select non-overlapping chains, ranked by matched minus missing words."""
        occupied = np.zeros(max((chain.end_word for chain in chains), default=0), bool)
        for chain in sorted(
            chains, key=lambda c: (self._sizes[c.template] - 2 * c.covered, c)
        ):
            if not occupied[chain.first_word : chain.end_word].any():
                occupied[chain.first_word : chain.end_word] = True
                yield chain


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    return split_words(
        from_utf8_buffers(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
