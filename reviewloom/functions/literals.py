"""Literal columns built from small Python collections."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def collection_literal(value: Mapping | Sequence, data_type: DataType | str) -> Column:
    """Build a map or array literal of the given type.

    The value is sent to the JVM as one JSON string and constant-folded by the optimizer, whereas
    `create_map` or `array` would need a JVM call and an expression node for every element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
