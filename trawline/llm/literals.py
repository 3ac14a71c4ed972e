"""Embed small lookup tables in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a nested value as one literal, parsed once, to avoid an expression per element."""
    return from_json(lit(json.dumps(value)), schema)
