"""Map-side aggregation of term counts before the shuffle.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trawline.llm.batches import from_utf8_buffers, to_utf8_buffers
from trawline.llm.words import split_words

_HELD_BYTES = 24 * 1024 * 1024
# Maps each UTF-8 byte to itself, its lowercase form, or a space if it is a term delimiter.
_FOLDED = np.array(
    [
        code if code > 127 else code | 32 if chr(code).isalpha() else 32
        for code in range(256)
    ],
    "u1",
)


def count_terms(
    batches: Iterator[pa.RecordBatch], once_per_text: bool
) -> Iterator[pa.Table]:
    """Yield a partial `count` for each `term` in `text`, grouped by the remaining columns.

    Per-batch counts are buffered, then merged and flushed when they reach a fixed memory limit.
    """
    buffered_counts = []
    for batch in batches:
        buffered_counts.append(_count_batch_terms(batch, once_per_text))
        if sum(counts.nbytes for counts in buffered_counts) >= _HELD_BYTES:
            yield _merge_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield _merge_counts(buffered_counts)


def _count_batch_terms(batch: pa.RecordBatch, once_per_text: bool) -> pa.RecordBatch:
    data, offsets = to_utf8_buffers(batch["text"])
    words, offsets = split_words(from_utf8_buffers(_FOLDED[data], offsets))
    terms = words.dictionary_encode()
    vocab_size = max(1, len(terms.dictionary))
    row_term_keys = (
        np.repeat(np.arange(len(batch)), np.diff(offsets)) * vocab_size
        + terms.indices.to_numpy()
    )
    if once_per_text:
        row_term_keys = np.unique(row_term_keys, return_counts=True)[0]

    # Identify each group by the index of the first row with its grouping key.
    group_keys = batch.drop_columns("text")
    codes = np.stack(
        [column.dictionary_encode().indices for column in group_keys.columns], axis=1
    )
    _, first_rows, group_ids = np.unique(
        codes, axis=0, return_index=True, return_inverse=True
    )
    row_ids, term_ids = np.divmod(row_term_keys, vocab_size)
    row_term_keys, counts = np.unique(
        first_rows[group_ids.ravel()][row_ids] * vocab_size + term_ids,
        return_counts=True,
    )
    row_ids, term_ids = np.divmod(row_term_keys, vocab_size)
    term_values = terms.dictionary.take(term_ids).cast(pa.string())
    return (
        group_keys.take(row_ids)
        .append_column("term", term_values)
        .append_column("count", pa.array(counts))
    )


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.Table:
    *key_cols, count_col = partial_counts[0].schema.names
    sums = (
        pa.Table.from_batches(partial_counts)
        .group_by(key_cols, use_threads=False)
        .aggregate([(count_col, "sum")])
    )
    return sums.select([*key_cols, f"{count_col}_sum"]).rename_columns(
        [*key_cols, count_col]
    )
