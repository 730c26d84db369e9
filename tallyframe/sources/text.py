"""Delimited-text export and import with a declared schema.

Import never infers types: each field is parsed as its declared type, a
field that does not fit becomes NULL, and the raw line of every such row is
kept in a side output so that nothing is dropped silently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Text formats shared by export and import: ISO dates and wall-clock
# timestamps with microseconds, so values survive the round trip exactly.
TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose fields may hold line breaks is read by one task, so files stay small.
ROWS_PER_FILE = 500_000


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as header-led delimited text; NULL is an empty field, an empty string a quoted one."""
    (df.write.options(**TEXT_OPTIONS).option("emptyValue", '""').option("sep", sep)
       .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", rejects_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read delimited text with ``schema``; return ``(rows, rejected_lines)``.

    Text fields come back as they were written, with their spaces, quotes,
    backslashes and line breaks. With ``rejects_path`` the rejected lines are
    written there as Parquet and read back, so that any query can be asked of
    them, a mere count included; Spark refuses that on the text itself.

    ``rows`` has exactly the schema's columns. ``rejected_lines`` holds the
    raw text of rows with a field that did not parse (those fields are NULL
    in ``rows``) and all its fields as parsed.
    """
    # An empty field is NULL and a quoted empty one an empty string. The reader
    # would make both NULL, so it marks the latter by a text that no file holds.
    empty = uuid.uuid4().hex
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (spark.read.options(**TEXT_OPTIONS).option("sep", sep)
                .option("multiLine", "true").option("emptyValue", empty)
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
                .option("enforceSchema", "false")
                .schema(with_corrupt).csv(path))
    names = [f.name for f in schema.fields]
    values = [F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    rows = raw.select(*values)
    # Every parsed field is kept beside the raw line: the reader only parses
    # the columns a query reads, so reading them all is what makes a bad
    # field in any column show up as a rejected row.
    rejected = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), *values)
    if rejects_path is not None:
        rejected.write.parquet(rejects_path)
        rejected = spark.read.parquet(rejects_path)
    return rows, rejected
