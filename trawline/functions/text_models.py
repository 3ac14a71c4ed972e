"""Batch inference over a column with a user-supplied text-to-text model.

A model takes a list of texts and returns one reply for each. Callers pass a loader so that weights
are loaded on the executors rather than serialized from the driver. A loader is a zero-argument
function that returns the model, or its import path in the form `package.module:function`.
"""

import hashlib
import logging
import pkgutil
import re
import sys
from collections.abc import Callable
from itertools import batched, chain
from types import ModuleType

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit
from pyspark.sql.types import StringType

from trawline.functions.text import WHITE_SPACE
from trawline.settings import ModelLoader, TextModel

TEXTS_PER_CALL = 32
# This code is deserialized for every task, so workers cache their models in a separate module.
_MODEL_CACHE_NAME = "trawline_loaded_models"


def generate_reply(text: Column, loader: ModelLoader) -> Column:
    """Return the model's reply, or null if the text is null or inference fails.

    Each Python worker loads the model once, on its first non-null input. If a batch fails, its
    texts are retried individually. Failure to load the model fails the job, since that is a
    configuration error rather than a bad record.
    """
    cache_key = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()

    def ask_model(texts: pa.Array) -> pa.Array:
        batches = batched(texts.drop_null().to_pylist(), TEXTS_PER_CALL)
        replies = chain.from_iterable(
            _predict_with_fallback(_get_or_load_model(cache_key, loader), list(batch))
            for batch in batches
        )
        valid_mask = texts.is_valid().to_pylist()
        return pa.array(
            [next(replies) if valid else None for valid in valid_mask], pa.string()
        )

    return arrow_udf(ask_model, StringType()).asNondeterministic()(text)


def build_keyword_prompt(text: Column, count: int) -> Column:
    """Build a prompt requesting at most `count` key phrases from the text."""
    instruction = (
        f"List at most {count} short key phrases of this page, separated by commas.\n\n"
    )
    return concat(lit(instruction), text)


def make_batch_model(predict_fn: Callable[[str], str | None]) -> TextModel:
    """Wrap a single-text prediction function as a batch model."""
    return lambda texts: list(map(predict_fn, texts))


def trial_model() -> TextModel:
    """Return a stub model for smoke tests that lists the last ten words of its input."""
    word_pattern = re.compile(f"[^{WHITE_SPACE}]+")

    def list_last_ten_words(text: str) -> str:
        words = word_pattern.findall(text)
        if len(words) < 10:
            raise ValueError("fewer than ten words")
        return ", ".join(words[-10:])

    return make_batch_model(list_last_ten_words)


def _predict_with_fallback(model: TextModel, texts: list[str]) -> list[bytes | None]:
    try:
        replies = zip(model(texts), texts, strict=True)
        # Encode here so that a reply that is not valid text cannot fail the whole Arrow batch.
        return [None if reply is None else reply.encode() for reply, _ in replies]
    except Exception:
        logging.getLogger(__name__).debug(
            "the text model failed on a call", exc_info=True
        )
    return (
        [_predict_with_fallback(model, [text])[0] for text in texts]
        if len(texts) > 1
        else [None]
    )


def _get_or_load_model(cache_key: str, loader: ModelLoader) -> TextModel:
    model_cache = vars(
        sys.modules.setdefault(_MODEL_CACHE_NAME, ModuleType(_MODEL_CACHE_NAME))
    )
    if cache_key not in model_cache:
        model_cache[cache_key] = (
            loader() if callable(loader) else pkgutil.resolve_name(loader)()
        )
    return model_cache[cache_key]
