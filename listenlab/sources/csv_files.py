"""CSV reading and writing with lossless round trips.

Files follow RFC 4180 and have a header. Null is an empty field and an empty string is ``""``, so
titles such as ``NA`` or ``null`` are never mistaken for missing values.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark reads any field equal to nullValue as null, which by default includes quoted empty
# strings. With a sentinel that appears in no file, only unquoted empty fields are null.
_SENTINEL_STRING = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV to a new directory, partitioned by ``partition_by``."""
    writer = df.write.partitionBy(*partition_by).options(**_CSV_OPTIONS)
    writer.csv(path, timestampFormat=_MICROSECOND_FORMAT)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_SENTINEL_STRING,
        enforceSchema=False,
        mode="FAILFAST",
    )
