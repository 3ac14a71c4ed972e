"""Spark jobs that maintain a crawl frontier and turn crawled pages into search documents."""

import sys

from pyspark import cloudpickle

from trawline.settings import PAGE_LIMITS, TEXT_OPENINGS, Settings
from trawline.sources.inputs import Source, TextFiles
from trawline.sources.jdbc import JdbcTable

__all__ = [
    "PAGE_LIMITS",
    "TEXT_OPENINGS",
    "JdbcTable",
    "Settings",
    "Source",
    "TextFiles",
]

# Pickle the Python helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
