"""The ledger: one row per invoice line, as the point-of-sale export delivers it.

The canonical schema is declared here and every read goes through it. A file
whose columns are missing or of another type fails the read instead of
silently loading nulls.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rfmkit.sources.files import is_folder

#: Canonical ledger columns, in output order.
LEDGER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("invoice_no", StringType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(18, 4)),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("country", StringType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail unless every declared column exists in ``found`` with the declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(f"{field.name} is {by_name[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def absent_mark(kind: DataType) -> str | None:
    """SQL for a value that stands for "no such column"; null for types in which every value is ordinary.

    It lies beyond all stored values, so the statistics of a file that has the column rule it out.
    """
    if isinstance(kind, DecimalType):
        digits = "9" * kind.precision
        return f"CAST('-{digits[kind.scale:]}.{digits[:kind.scale]}' AS {kind.simpleString()})"
    marks = {
        LongType(): f"CAST('{-(2**63)}' AS BIGINT)",
        IntegerType(): f"CAST('{-(2**31)}' AS INT)",
        StringType(): "'\\u0001no such column'",
        DateType(): "DATE'0001-01-01'",
        TimestampNTZType(): "TIMESTAMP_NTZ'0001-01-01 00:00:01'",
    }
    return marks.get(kind)


def marked(declared: StructType) -> StructType:
    """The schema under which a column that a file lacks reads as its mark instead of as null."""
    return StructType([StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent_mark(f.dataType)}) for f in declared.fields])


def checked(field: StructField) -> Column:
    """The column, failing at a row whose file lacks it."""
    absent = F.col(field.name) == F.expr(absent_mark(field.dataType))
    return F.when(absent, F.raise_error(F.lit(f"missing column {field.name}"))).otherwise(F.col(field.name)).alias(field.name)


def check_files(files: DataFrame, read: Callable[[StructType], DataFrame], declared: StructType, what: str) -> None:
    """:func:`check_schema` for each stored file; ``read`` reads them with a given schema.

    One file's footer tells the columns and types to expect. Of the others, Spark's tasks look
    for rows that hold a mark of an absent column. Row groups of complete files are passed over by
    their statistics, so this reads footers in parallel and hardly any data. Times have no such
    statistics; :func:`read_declared` checks them as they are read.
    """
    check_schema(files.schema, declared, what)
    if any(absent_mark(f.dataType) is None for f in declared.fields):
        return _check_each(files, declared)
    known = [f for f in declared.fields if not isinstance(f.dataType, TimestampNTZType)]
    absent = [F.col(f.name) == F.expr(absent_mark(f.dataType)) for f in known]
    found = read(marked(declared)).where(reduce(Column.__or__, absent)).agg(*[F.max(a).alias(f.name) for a, f in zip(absent, known)]).first()
    missing = [name for name, is_missing in found.asDict().items() if is_missing]
    if missing:
        raise SchemaMismatch(f"{what}: a file has " + "; ".join(f"missing column {name}" for name in missing))


def _check_each(files: DataFrame, declared: StructType) -> None:
    """Look at every file's footer from here, for tables whose types have no mark."""
    paths = files.inputFiles()
    if len(paths) > 1:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda path: check_schema(files.sparkSession.read.parquet(path).schema, declared, path), paths))


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema; a file without one of its columns or types fails."""
    if not is_folder(spark, path):
        check_schema(spark.read.parquet(path).schema, schema, what)
        return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])
    check_files(spark.read.parquet(path), lambda s: spark.read.schema(s).parquet(path), schema, what)
    if any(absent_mark(f.dataType) is None for f in schema.fields):
        return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])
    # Filters on times never reach the scan, so checking them here costs no pushdown.
    columns = [checked(f) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name) for f in schema.fields]
    return spark.read.schema(marked(schema)).parquet(path).select(columns)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice-line Parquet files as the canonical ledger."""
    return read_declared(spark, path, LEDGER_SCHEMA, "ledger")


def to_ledger(df: DataFrame) -> DataFrame:
    """Cast a DataFrame with the ledger's column names to the canonical ledger types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger stored as ``retail_lines`` in a folder of Parquet tables."""
    return read_ledger(spark, table_path(tables_dir, "retail_lines"))
