"""Language detection by naive Bayes over character trigrams (Dunning, 1994)."""

from itertools import accumulate, chain, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    col,
    collect_list,
    concat,
    count_distinct,
    exp,
    flatten,
    get,
    lit,
    log,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trawline.cluster.scratch import AppendOnlyTable
from trawline.functions.arrays import bind, null_if_empty, empty_if_null, make_struct
from trawline.functions.batches import limit_arrow_batch_size, apply_batch_udf
from trawline.functions.text import head, is_filled
from trawline.functions.trigrams import (
    BUCKETS,
    count_trigrams,
    ngram_bucket,
    sum_trigram_weights,
)
from trawline.settings import ExtractionSettings
from trawline.sources.schemas import SCHEMAS

# Each language has BUCKETS weights regardless of corpus size, so a block is at most 50 MiB.
LANGUAGES_PER_BLOCK = 200

# `totals` holds each text segment's log-sum-exp over a block's languages. `candidates` holds the
# log-likelihoods of languages that meet the probability threshold for any segment when normalized
# within this block alone.
_CANDIDATE = pa.struct({"language": pa.string(), "scores": pa.list_(pa.float64())})
_BLOCK_SCORES = pa.struct(
    {"totals": pa.list_(pa.float64()), "candidates": pa.list_(_CANDIDATE)}
)

_LEADING_LINES = 3
_SMOOTHING = 0.1
# Each letter appears in three trigrams, so weights are divided by three to avoid overcounting.
_OVERLAP = 3
_ROUNDING = 1e-9


def trigram_counts(labelled_texts: DataFrame) -> DataFrame:
    """Count the `occurrences` of each trigram (`ngram`) in the `text` of each `lang`.

    Trigrams are counted map-side, so only the partial counts are shuffled.
    """
    limit_arrow_batch_size(labelled_texts.sparkSession)
    return (
        labelled_texts.select("lang", "text")
        .dropna()
        .mapInArrow(count_trigrams, SCHEMAS["trigram_counts"])
        .groupBy("lang", "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def language_profiles(counts: DataFrame) -> DataFrame:
    """Add each trigram's Laplace-smoothed `log_prob` per language to materialized `trigram_counts`.

    The table grows with alphabet size, not corpus size, so the join on language stays small.
    """
    totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("total"))
    smoothed_total = col("total") + counts.agg(count_distinct("ngram")).scalar()
    log_prob = log((col("occurrences") + 1) / smoothed_total)
    return counts.join(totals, "lang").withColumn("log_prob", log_prob).drop("total")


class LanguageDetector:
    """Scores texts map-side against a materialized table of `trigram_counts`.

    All languages in the table are supported. If they do not fit into one broadcast, texts are
    scored against one block of languages at a time, with the same result.
    """

    def __init__(self, counts: DataFrame) -> None:
        bucket = ngram_bucket(col("ngram")).alias("bucket")
        self._buckets = counts.groupBy("lang", bucket).agg(
            F.sum("occurrences").alias("seen")
        )
        languages, count_matrix = self._counts_after(None)
        self._is_known = count_matrix.any(axis=0)
        if len(languages) == LANGUAGES_PER_BLOCK:
            self._is_known[
                self._buckets.select("bucket").distinct().toArrow()[0].to_numpy()
            ] = True
        self._first_block = self._block(languages, count_matrix)

    def with_likely(
        self, df: DataFrame, text: Column, settings: ExtractionSettings
    ) -> DataFrame:
        """Add a `likely` column of the text's detected languages, by descending `probability`.

        The text and each of its leading lines are scored separately, and each language gets its
        maximum probability across them, so a page that starts in a second language lists both.
        """
        limit_arrow_batch_size(df.sparkSession)
        lines = F.slice(F.filter(split(text, "\n"), is_filled), 1, _LEADING_LINES)
        segments = concat(array(head(text, settings.language_input_chars)), lines)
        block = self._first_block
        scored = df.withColumn("scores", array(block.scores(segments, settings)))
        checkpoint = None
        while len(block.languages) == LANGUAGES_PER_BLOCK:
            previous_checkpoint = checkpoint
            checkpoint = AppendOnlyTable(scored)
            if previous_checkpoint:
                previous_checkpoint.discard()
                block.weights.destroy()
            block = self._block(*self._counts_after(block.languages[-1]))
            updated_scores = array_append("scores", block.scores(segments, settings))
            scored = checkpoint.newest.withColumn("scores", updated_scores)
        likely = _likely_languages(array_compact("scores"), settings)
        return scored.withColumn("likely", likely).drop("scores")

    def _counts_after(self, last: str | None) -> tuple[list[str], np.ndarray]:
        """Return the sorted block of languages after `last` and their count matrix by bucket."""
        remaining = (
            self._buckets if last is None else self._buckets.filter(col("lang") > last)
        )
        grouped = remaining.groupBy("lang").agg(collect_list(struct("bucket", "seen")))
        languages, bucket_lists = (
            grouped.orderBy("lang").limit(LANGUAGES_PER_BLOCK).toArrow().columns
        )
        count_matrix = np.zeros((len(languages), BUCKETS))
        for row, buckets in zip(count_matrix, bucket_lists):
            bucket_ids, occurrences = buckets.values.flatten()
            row[bucket_ids.to_numpy()] = occurrences.to_numpy()
        return languages.to_pylist(), count_matrix

    def _block(self, languages: list[str], count_matrix: np.ndarray) -> "_Block":
        totals = (
            count_matrix.sum(axis=1, keepdims=True) + _SMOOTHING * self._is_known.sum()
        )
        # Trigrams that occur in no language get zero weight.
        weights = (
            np.log((count_matrix + _SMOOTHING) / totals) * self._is_known / _OVERLAP
        )
        sc = self._buckets.sparkSession.sparkContext
        return _Block(
            languages, sc.broadcast(np.ascontiguousarray(weights.T, np.float32))
        )


class _Block(NamedTuple):
    """A subset of languages and their broadcast bucket-by-language log-likelihood matrix."""

    languages: list[str]
    weights: Broadcast

    def scores(self, pieces: Column, settings: ExtractionSettings) -> Column:
        """Return `_BLOCK_SCORES` for the text segments that contain letters, or null if none do."""
        languages, weights = self
        min_probability = settings.min_language_probability

        def summarize_scores(scores: np.ndarray) -> tuple | None:
            if not scores.size:
                return None
            totals = np.logaddexp.reduce(scores, axis=1)
            candidate_indices = np.flatnonzero(
                np.exp(scores.T - totals).max(axis=1) >= min_probability - _ROUNDING
            )
            return totals.tolist(), [
                (languages[i], scores[:, i].tolist()) for i in candidate_indices
            ]

        def score_languages(rows: list[list[str] | None]) -> list[tuple | None]:
            texts = [[text or "" for text in row or []] for row in rows]
            scores, has_letters = sum_trigram_weights(
                list(chain(*texts)), weights.value
            )
            row_slices = starmap(
                slice, pairwise(accumulate(map(len, texts), initial=0))
            )
            return [
                summarize_scores(scores[row_slice][has_letters[row_slice]])
                for row_slice in row_slices
            ]

        return apply_batch_udf(score_languages, _BLOCK_SCORES, pieces)


def label_by_declared_language(pages: DataFrame) -> DataFrame:
    """Build labelled training data from the `content` of pages declaring exactly one language."""
    codes = col("declared.code")
    return pages.filter(size(codes) == 1).select(
        get(codes, 0).alias("lang"), col("content").alias("text")
    )


def fill_languages(
    pages: DataFrame, detector: LanguageDetector, settings: ExtractionSettings
) -> DataFrame:
    """Set `languages` from `declared`, falling back to `likely`, and add `language_method`."""
    declared = col("declared.code")
    has_declared = size(empty_if_null(declared)) > 0
    pages = detector.with_likely(pages, when(~has_declared, col("content")), settings)
    languages = when(
        has_declared, F.slice(declared, 1, settings.max_languages)
    ).otherwise(null_if_empty(col("likely.language")))
    method = when(has_declared, "extracted").when(
        col("languages").isNotNull(), "detected"
    )
    return pages.withColumn("languages", languages).withColumn(
        "language_method", method.otherwise("none")
    )


def _likely_languages(blocks: Column, settings: ExtractionSettings) -> Column:
    """Normalize scores across all blocks and return the top languages that meet the threshold."""

    def to_probability(score: Column, segment_index: Column) -> Column:
        likelihood_ratios = transform(
            blocks, lambda block: exp(block["totals"][segment_index] - score)
        )
        return 1 / aggregate(likelihood_ratios, lit(0.0), lambda acc, x: acc + x)

    def build_prediction(candidate: Column) -> Column:
        return bind(
            transform(candidate["scores"], to_probability),
            lambda probabilities: make_struct(
                probability=array_max(probabilities),
                in_whole_text=probabilities[0],
                language=candidate["language"],
            ),
        )

    predictions = transform(flatten(blocks["candidates"]), build_prediction)
    min_probability = settings.min_language_probability
    likely = F.filter(
        predictions, lambda prediction: prediction["probability"] >= min_probability
    )
    return F.slice(sort_array(likely, asc=False), 1, settings.max_languages)
