"""Nested constants built from one JSON text.

A coefficient vector or a short list of records written as one literal per
element costs one expression object per element to build; parsing a single
JSON text instead is constant-folded by the optimizer into the same literal.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value, data_type: str) -> Column:
    """``value`` (lists, dicts, numbers, strings, None) as a constant of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
