"""Writing listings out: CSV and JSON Lines exports and one dataset per type.

CSV exports keep every value as text exactly: quotes, embedded newlines,
leading zeros and surrounding spaces survive a read back, and null stays
apart from the empty string. JSON exports keep null fields and write
non-ASCII text as itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make a CSV round trip exact: an empty string is written as ""
# and null as nothing, surrounding spaces are kept, and values with commas,
# quotes or newlines are quoted.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, a quoted "" is the empty string; an unquoted empty field is null (see read_csv).
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as UTF-8 CSV part files with a header."""
    w = _as_text(df).write.mode("overwrite")
    for k, v in CSV_WRITE.items():
        w = w.option(k, v)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export back with every column as text, bound by header name.

    The reader reports an unquoted empty field as a marker and then as null.
    The marker is new for each read, so no stored text can equal it.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    r = spark.read.schema(schema).option("enforceSchema", "false").option("nullValue", uuid.uuid4().hex)
    for k, v in CSV_READ.items():
        r = r.option(k, v)
    return r.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as JSON Lines, null fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_by_type(df: DataFrame, path: str, type_col: str = "entity_type") -> bool:
    """Write one dataset per value of ``type_col`` under ``path``.

    Only the types present in ``df`` are replaced (dynamic partition
    overwrite); other types keep what they hold. An empty result writes
    nothing and returns False, so a type is never emptied by a failed run.
    """
    if df.limit(1).count() == 0:
        return False
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(type_col)
     .parquet(path))
    return True
