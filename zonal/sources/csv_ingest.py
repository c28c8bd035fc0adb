"""CSV ingest with declared types and a quarantine for rows that do not parse.

Each file's own header names its columns, in any order.  Names are matched to the declared
schema case-insensitively, with spaces read as underscores ("Street Code1"
is ``street_code1``); extra columns are ignored and a missing required column
is an error.  The CSV parser runs in PERMISSIVE mode with a corrupt-record column, so a row whose numeric, date or timestamp field holds unparseable text
keeps its raw line and goes to the quarantine table together with the name of
its file, while every other row is typed in the same scan.  Strings keep
their case and surrounding spaces; an empty quoted field stays an empty
string, an empty unquoted field is null; ``NaN`` and ``Infinity`` parse as the
special doubles.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.session import first_lines, starts_with

CORRUPT = "_corrupt_record"
# Stand-in the parser gives an empty quoted field, so it is not read as null.
_EMPTY_QUOTED = "\u0001"


def normalise_name(name: str) -> str:
    return re.sub(r"\s+", "_", name.strip()).lower()


def csv_options() -> dict[str, str]:
    """Reader options shared by every feed (and by writers of test copies)."""
    return {
        "header": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nanValue": "NaN",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]",
        "dateFormat": "yyyy-MM-dd",
        "enforceSchema": "true",
        "escape": '"',
        "emptyValue": _EMPTY_QUOTED,
    }


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a file."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns


def resolve_schema(
    header: Sequence[str], schema: T.StructType, required: Sequence[str] = ()
) -> tuple[T.StructType, dict[str, str]]:
    """Schema in header order (extras as strings) and the header->field map."""
    targets = {f.name.lower(): f for f in schema.fields}
    fields, mapping, seen = [], {}, set()
    unique = len(set(header)) == len(header) and CORRUPT not in header
    for i, raw in enumerate(header):
        key = normalise_name(raw)
        f = targets.get(key)
        # Reading under the header's own names keeps the header check quiet.
        name = raw if unique else f"_c{i}"
        if f is not None and key not in seen:
            seen.add(key)
            fields.append(T.StructField(name, f.dataType, True))
            mapping[f.name] = name
        else:
            fields.append(T.StructField(name, T.StringType(), True))
    missing = [r for r in required if r.lower() not in seen]
    if missing:
        raise ValueError(f"CSV input lacks column(s) {', '.join(missing)}")
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields), mapping


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Parse a CSV folder against ``schema``.

    Returns the declared columns plus ``_source_file`` and ``_corrupt_record``
    (null for rows that parsed).  Missing optional columns are null.  Files with
    the same header are read together.
    """
    groups: dict[str, list[str]] = {}
    for file, line in first_lines(spark, path).items():
        groups.setdefault(line, []).append(file)
    parts = [
        _read_alike(spark, files, schema, required, multi_line)
        for files in list(groups.values()) or [[path]]
    ]
    return reduce(DataFrame.union, parts)


def _read_alike(
    spark: SparkSession, files: list[str], schema: T.StructType, required: Sequence[str], multi_line: bool
) -> DataFrame:
    header = header_columns(spark, files[0])
    read_schema, mapping = resolve_schema(header, schema, required)
    reader = spark.read.schema(read_schema).options(**csv_options())
    if read_schema.names[:-1] == header:
        # Every file's header is held against these names.
        reader = reader.option("enforceSchema", "false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    raw = reader.csv(files)
    cols = []
    for f in schema.fields:
        if f.name in mapping:
            c = F.col(f"`{mapping[f.name]}`")
            if isinstance(f.dataType, T.StringType):
                c = F.when(c == F.lit(_EMPTY_QUOTED), F.lit("")).otherwise(c)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols, F.col("_metadata.file_path").alias("_source_file"), F.col(CORRUPT))


def require_numeric_values(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Raise an error that names a CSV column with a value that is no number."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = read_typed_csv(spark, path, text, required=columns)
    wrong = lambda c: (F.trim(c) != "") & F.col(c).try_cast("double").isNull()
    counts = raw.agg(*(F.count_if(wrong(c)).alias(c) for c in columns)).first()
    for c in columns:
        if counts[c]:
            raise ValueError(f"feature column {c!r} is not numeric in {counts[c]} row(s)")


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table_dir: str,
    quarantine_dir: str,
    required: Sequence[str] = (),
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Type a CSV folder into Parquet at ``table_dir``; bad rows to ``quarantine_dir``.

    The parsed rows are persisted once so that both outputs come from one
    scan of the CSV text.  Returns the two tables read back.
    """
    parsed = read_typed_csv(spark, path, schema, required, multi_line).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.filter(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
        bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(
            F.col("_source_file").alias("file_name"), F.col(CORRUPT).alias("raw_line")
        )
        good.write.mode("errorifexists").parquet(table_dir)
        bad.write.mode("errorifexists").parquet(quarantine_dir)
    finally:
        parsed.unpersist()
    return spark.read.parquet(table_dir), spark.read.parquet(quarantine_dir)


def read_feed(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read a feed from Parquet or from CSV with a header and declared types.

    The first bytes of the data tell which it is.  A CSV field that does not parse
    is null, and the rest of its row stays (``ingest_csv`` sets such rows aside).
    """
    if starts_with(spark, path, b"PAR1"):
        df = spark.read.parquet(path)
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks column(s) {', '.join(missing)}")
        return df
    return read_typed_csv(spark, path, schema, required).select(*[f.name for f in schema.fields])
