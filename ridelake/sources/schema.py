"""Build StructTypes from ``"name TYPE, ..."`` column lists without a running session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BINARY": T.BinaryType(),
}


def columns(spec: str) -> T.StructType:
    """``"a INT, b DECIMAL(18,3)"`` to a StructType of nullable fields."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.strip().split(None, 1)
        type_name = type_name.strip().upper()
        dec = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", type_name)
        data_type = T.DecimalType(int(dec.group(1)), int(dec.group(2))) if dec else _SIMPLE[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)
