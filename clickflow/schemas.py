"""Fixed schemas of the raw feeds and of the tables the jobs write.

Raw feeds are read with these schemas, never inferred: every field is
nullable, a broken JSON line becomes an all-null row, and JSON keys must
match the declared case exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOSPITAL_SLOT = _struct(("name", S), ("hospital", T.ArrayType(S, True)))

CLICK_SCHEMA = _struct(
    ("anonymousId", S),
    ("context", _struct(("userAgent", S), ("ip", S), ("locale", S), ("page", _struct(("url", S))))),
    ("messageId", S),
    ("hospitalId", S),
    (
        "properties",
        _struct(
            ("path", S),
            ("page", S),
            ("button", HOSPITAL_SLOT),
            ("action", HOSPITAL_SLOT),
            ("properties", _struct(("hospitalId", S), ("pageName", S), ("routeName", S), ("to", S))),
        ),
    ),
    ("event", S),
    ("timestamp", S),
    ("type", S),
    ("userId", S),
)

SEARCH_STRUCT = _struct(("keyword", S), ("boardId", S), ("type", S))

PROCEDURE_SCHEMA = _struct(
    ("category", S),
    (
        "context",
        _struct(
            (
                "page",
                _struct(("path", S), ("referrer", S), ("title", S), ("url", S), ("search", SEARCH_STRUCT)),
            ),
            ("userAgent", S),
            ("ip", S),
        ),
    ),
    ("event", S),
    ("messageId", S),
    ("name", S),
    ("properties", _struct(("url", S), ("creative", S), ("name", S), ("position", S), ("promotion_id", S))),
    ("integrations", _struct(("Actions Amplitude", _struct(("session_id", S))))),
    ("timestamp", S),
    ("traits", _struct(("customerId", S))),
    ("type", S),
    ("userId", S),
    ("version", S),
)

# Stored count audits: one row per metric, labelled by table, side and metric.
AUDIT_SCHEMA = _struct(
    ("batch", S), ("table_name", S), ("side", S), ("metric", S), ("value", T.LongType())
)

# Weather readings as the yearly CSV holds them (only the used columns typed).
WEATHER_SCHEMA = _struct(
    ("STATION", S),
    ("DATE", T.DateType()),
    ("LATITUDE", T.DoubleType()),
    ("LONGITUDE", T.DoubleType()),
    ("ELEVATION", T.DoubleType()),
    ("NAME", S),
    ("TEMP", T.DoubleType()),
    ("DEWP", T.DoubleType()),
    ("WDSP", T.DoubleType()),
    ("MXSPD", T.DoubleType()),
    ("GUST", T.DoubleType()),
    ("MAX", T.DoubleType()),
    ("MIN", T.DoubleType()),
    ("PRCP", T.DoubleType()),
    ("FRSHTT", S),
)

# Name of the column that holds a row's landing folder.
BATCH_COLUMN = "partition_0"
