"""Chi-squared divergence between the term distributions of sources in the same language.

1. A first pass computes document frequencies and drops each language's rare terms.
2. The remaining terms form a `Vocabulary` of minimal transducers, with ordinals in byte order.
3. A second pass streams the texts through the vocabulary and counts occurrences by ordinal. After
   this, terms are never shuffled or compared as strings, and ordinals break ties.
4. Counts become smoothed fixed-point probabilities scaled by `SCALE`. Probabilities p and q
   contribute Pearson's term, floor((p - q)^2 / q). All arithmetic uses exact integers.

Tasks pre-aggregate their counts, so hot sources or terms do not cause skew. Sources are compared
using sparse profiles, in grid cells with a bounded number of sources and terms.

Edge cases: a null text, language or source is treated as empty, and a source with no terms still
appears in the pairs. Every row is a document, including duplicates, and texts are never truncated.
Ties are broken by the item's UTF-8 bytes. Other columns are ignored, and empty input gives no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
)

from trawline.cluster.parallel import run_concurrently
from trawline.cluster.scratch import materialize
from trawline.llm.batches import (
    list_lengths,
    map_batches,
    lengths_to_offsets,
    whole_text,
)
from trawline.llm.joins import (
    num_blocks,
    broadcast_if_small,
    prepare_grid_join,
    join_aggregate,
)
from trawline.llm.term_counts import count_terms
from trawline.llm.vocabulary import Tables, Vocabulary
from trawline.operators.ranking import top_n_per_group

SCALE = 1_000_000_000
SOURCES_PER_TILE = 64
TERMS_PER_BLOCK = 8192

# This byte never occurs in UTF-8, so each language's keys sort contiguously, in term order.
_SEPARATOR = b"\xff"
# A profile entry packs a term's probability into these low bits and its index in the block above.
_SHARE_BITS = 32
_TEXT, _COUNT = pa.string(), pa.int64()
_FREQUENCIES = pa.schema({"lang": _TEXT, "term": _TEXT, "count": _COUNT})
_KEPT = pa.schema({"term": _TEXT, "key": pa.binary()})
_OCCURRENCES = pa.schema(
    {"lang": _TEXT, "source": _TEXT, "count": _COUNT, "key": pa.binary()}
)


class SourceDivergence:
    """Compare the smoothed term distributions of the sources in each language.

    A language's vocabulary holds the terms found in at least `min_documents` of its documents.
    Given V such terms with N total occurrences in a source or the whole language, a term seen
    `count` times has probability 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)).
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = 3,
        smoothing: int = 1,
        lang_column: str = "lang",
        source_column: str = "source",
        text_column: str = "text",
    ) -> None:
        if smoothing < 1:
            raise ValueError("smoothing must be at least 1")
        self._smoothing = smoothing
        columns = [
            col(name).cast("string")
            for name in (lang_column, source_column, text_column)
        ]
        texts = docs.select(*map(whole_text, columns)).toDF("lang", "source", "text")
        vocab_terms = materialize(_build_vocabulary(texts, min_documents))
        keyed_terms = vocab_terms.select("term", _term_key().alias("key"))
        vocabulary = Vocabulary(keyed_terms)
        occurrences = vocabulary.numbered(texts, _count_term_occurrences, _OCCURRENCES)
        counts = occurrences.groupBy("lang", "source", "ordinal").agg(
            F.sum("count").alias("count")
        )
        self._counts, self._terms = run_concurrently(
            docs.sparkSession,
            lambda: materialize(counts),
            lambda: materialize(vocabulary.numbered(keyed_terms, iter, _KEPT)),
        )
        self._sources = materialize(self._totals(texts, vocab_terms))
        self._shares = self._counts.join(
            broadcast_if_small(self._sources), ["lang", "source"]
        ).withColumn("p", self._share("count", "total"))

    def pairs(self) -> DataFrame:
        """For each `lang` and `source`, rank the other sources (`item`) by divergence (`value`).

        The divergence is summed over the vocabulary, with the other source's probability as q.
        """
        cell_keys = ["lang", "block", "grid_row", "grid_column"]
        profiles = materialize(self._profiles())
        left, right = (
            df.groupBy(cell_keys)
            for df in prepare_grid_join(profiles, profiles, "source")
        )
        schema = "lang string, source string, item string, value long"
        divergences = (
            left.cogroup(right)
            .applyInArrow(_compare_tiles, schema)
            .filter(col("source") != col("item"))
            .groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"))
        )
        rank_window = Window.partitionBy("lang", "source").orderBy(
            desc("value"), "item"
        )
        return divergences.withColumn("rank", row_number().over(rank_window))

    def terms(self, top: int = 200) -> DataFrame:
        """Return the `top` overrepresented terms (`item`) occurring in each `lang` and `source`.

        A term's `value` uses its language-wide probability as q.
        """
        lang_counts = self._counts.groupBy("ordinal").agg(
            F.sum("count").alias("overall")
        )
        overrepresented = (
            join_aggregate(self._shares, lang_counts, "ordinal")
            .withColumn("q", self._share("overall", "lang_total"))
            .filter("p > q")
            .select(
                "lang", "source", "ordinal", expr("(p - q) * (p - q) div q AS value")
            )
        )
        ranked = top_n_per_group(
            overrepresented, ["lang", "source"], [desc("value"), "ordinal"], top, "rank"
        )
        decoded = ranked.join(self._terms, "ordinal").withColumnRenamed("term", "item")
        return decoded.select("lang", "source", "item", "value", "rank")

    def report(self, top: int = 200) -> DataFrame:
        """Return the union of `pairs` and `terms`, with `part` set to `pair` or `term`."""
        pairs = self.pairs().withColumn("part", lit("pair"))
        combined = pairs.union(self.terms(top).withColumn("part", lit("term")))
        return combined.select("lang", "source", "part", "item", "value", "rank")

    def _share(self, count: str, total: str) -> Column:
        scaled = f"cast({count} + {self._smoothing} AS decimal(20)) * {SCALE}"
        return expr(
            f"1 + {scaled} div greatest(1, {total} + {self._smoothing} * terms)"
        )

    def _totals(self, texts: DataFrame, kept: DataFrame) -> DataFrame:
        """Return each source's `total` and its language's `sources`, `terms` and `first` ordinal."""
        zero_counts = texts.select("lang", "source", lit(None).cast("long"), lit(0))
        aggregates = F.sum("count").alias("total"), F.min("ordinal").alias("first")
        sources = (
            self._counts.union(zero_counts).groupBy("lang", "source").agg(*aggregates)
        )
        langs = sources.groupBy("lang").agg(
            F.sum("total"), F.min("first"), F.count("*")
        )
        return (
            sources.drop("first")
            .join(langs.toDF("lang", "lang_total", "first", "sources"), "lang")
            .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
            .fillna(0)
        )

    def _profiles(self) -> DataFrame:
        """Build sparse `entries` per source and `block`; absent terms have probability `floor`."""
        term_index = col("ordinal") - col("first")
        entry = shiftleft(term_index % TERMS_PER_BLOCK, _SHARE_BITS) + col("p")
        block = F.floor(term_index / TERMS_PER_BLOCK).cast("int").alias("block")
        entries = self._shares.groupBy("lang", "source", block).agg(collect_list(entry))
        block_count = greatest(num_blocks(col("terms"), TERMS_PER_BLOCK), lit(1))
        width = least(
            col("terms") - col("block") * TERMS_PER_BLOCK, lit(TERMS_PER_BLOCK)
        )
        tile_count = num_blocks(col("sources"), SOURCES_PER_TILE)
        join_keys = ["lang", "source", "block"]
        return (
            self._sources.withColumn(
                "block", explode(sequence(lit(0), block_count - 1))
            )
            .join(entries.toDF(*join_keys, "entries"), join_keys, "left")
            .select(
                *join_keys,
                "entries",
                width,
                self._share("0", "total"),
                tile_count,
                tile_count,
            )
            .toDF(*join_keys, "entries", "width", "floor", "grid_rows", "grid_columns")
        )


def _term_key() -> Column:
    return concat(
        col("lang").cast("binary"), lit(_SEPARATOR), col("term").cast("binary")
    )


def _build_vocabulary(texts: DataFrame, min_documents: int) -> DataFrame:
    def count_documents(batches: Tables) -> Iterator[list]:
        for table in count_terms(batches, once_per_text=True):
            yield from (batch.columns for batch in table.to_batches())

    partial_counts = map_batches(texts.drop("source"), count_documents, _FREQUENCIES)
    frequencies = partial_counts.groupBy("lang", "term").agg(
        F.sum("count").alias("documents")
    )
    return frequencies.filter(col("documents") >= min_documents).drop("documents")


def _count_term_occurrences(batches: Tables) -> Tables:
    for table in count_terms(batches, once_per_text=False):
        key_parts = [table[name].cast(pa.binary()) for name in ("lang", "term")]
        keys = pc.binary_join_element_wise(*key_parts, _SEPARATOR)
        yield table.append_column("key", keys).select(_OCCURRENCES.names)


def _compare_tiles(own: pa.Table, other: pa.Table) -> pa.Table:
    """Compute the divergence over one block of terms for every source pair across two tiles.

    The baseline treats every term as absent from the source, which requires only the few distinct
    probabilities of the other sources. It is then corrected for the terms that are present.
    """
    sums = np.zeros((len(own), len(other)), np.int64)
    if sums.size and (width := own["width"][0].as_py()):
        q = np.tile(other["floor"].to_numpy(), (width, 1))
        term_indices, probs, lengths = _flatten_profiles(other)
        q[term_indices, np.repeat(np.arange(len(other)), lengths)] = probs
        unique_q, q_counts = zip(
            *[np.unique(column, return_counts=True) for column in q.T]
        )
        starts = lengths_to_offsets(list(map(len, unique_q)))[:-1]
        unique_q = np.concatenate(unique_q)
        q_counts = np.concatenate(q_counts)

        term_indices, probs, lengths = _flatten_profiles(own)
        offsets = lengths_to_offsets(lengths)
        for row, floor in enumerate(own["floor"].to_numpy()):
            row_slice = slice(offsets[row], offsets[row + 1])
            row_q = q[term_indices[row_slice]]
            sums[row] = np.add.reduceat(
                _chi_squared_terms(floor, unique_q) * q_counts, starts
            )
            sums[row] += (
                _chi_squared_terms(probs[row_slice, None], row_q)
                - _chi_squared_terms(floor, row_q)
            ).sum(axis=0)
    rows, columns = np.indices(sums.shape).reshape(2, -1)
    pairs = own.select(["lang", "source"]).take(rows)
    pairs = pairs.append_column("item", other["source"].take(columns))
    return pairs.append_column("value", [sums.ravel()])


def _flatten_profiles(profiles: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened term indices and probabilities, and the length of each profile."""
    entries = profiles["entries"].combine_chunks()
    return *np.divmod(entries.flatten().to_numpy(), 1 << _SHARE_BITS), list_lengths(
        entries
    )


def _chi_squared_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
