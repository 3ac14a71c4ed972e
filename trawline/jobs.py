"""Discovery of batch and streaming jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_BATCH_MODULES = (
    "crawl frontier fetching discovery urls pages descriptions keywords languages contacts"
    " documents index reports retention staging upkeep"
)
_STREAMING_MODULES = "crawl frontier index documents events claims"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public `(spark, source, ...)` functions in the job modules."""
    modules = [f"trawline.plans.{name}" for name in _BATCH_MODULES.split()]
    modules += [f"trawline.streaming.{name}" for name in _STREAMING_MODULES.split()]
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
