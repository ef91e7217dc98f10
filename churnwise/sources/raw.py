"""Raw CSV feeds: every column arrives as text and is typed explicitly.

The CSV dialect is a header row, commas, double-quote escapes and UTF-8. Quoted text may hold line
breaks, so one task reads a whole file; large feeds come as folders of files. The reader fails fast on a
malformed record. An empty quoted field stays an empty string: only the
``null_token`` reads as NULL, so ``""`` and a missing value stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schemas import LANDING, all_strings

NULL_TOKEN = "\\N"


def read_raw_csv(spark: SparkSession, path: str, table: str, null_token: str = NULL_TOKEN) -> DataFrame:
    """Read a raw CSV feed of landing table ``table`` as all-string columns."""
    return (
        spark.read.schema(all_strings(LANDING[table]))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .csv(path)
    )


def _typed(c: str, dtype: T.DataType):
    """Expression parsing raw text column ``c`` as ``dtype``; NULL when it does
    not parse. Blank end dates count as missing."""
    if c == "end_date":
        return F.expr("try_to_date(nullif(end_date, ''), 'yyyy-MM-dd')")
    if isinstance(dtype, T.DateType):
        return F.expr(f"try_to_date(`{c}`, 'yyyy-MM-dd')")
    if isinstance(dtype, T.TimestampType):
        return F.expr(f"try_to_timestamp(`{c}`)")
    if isinstance(dtype, T.StringType):
        return F.col(c)
    return F.expr(f"try_cast(`{c}` AS {dtype.simpleString()})")


def type_raw(raw: DataFrame, table: str) -> DataFrame:
    """Cast a raw all-string table to the landing schema; unparseable values
    become NULL (``unparseable`` reports them). Blank end dates are NULL."""
    cols = []
    for f in LANDING[table].fields:
        if f.name in raw.columns:
            cols.append(_typed(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(cols)


def readable(table: str, column: str) -> Column:
    """True where a raw value is missing or reads as its column's type."""
    return F.col(column).isNull() | _typed(column, LANDING[table][column].dataType).isNotNull()


def unparseable(raw: DataFrame, table: str) -> DataFrame:
    """Raw values that are present but do not parse as their declared type:
    (table_name, rule, column_name, value, n_rows)."""
    checks = [
        (f.name, _typed(f.name, f.dataType))
        for f in LANDING[table].fields
        if f.name in raw.columns and not isinstance(f.dataType, T.StringType)
    ]
    # One row per (column, raw value) pair, then a single aggregate over all columns.
    pairs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        (F.nullif(F.col(name), F.lit("")) if name == "end_date" else F.col(name)).alias("value"),
                        typed.isNull().alias("failed"),
                    )
                    for name, typed in checks
                ]
            )
        ).alias("p")
    ).select("p.*")
    return (
        pairs.filter(F.col("value").isNotNull() & F.col("failed"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit("castable").alias("rule"),
            "column_name",
            "value",
            "n_rows",
        )
    )
