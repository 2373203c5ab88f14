"""CSV in the store's exchange format, for customer lists and exported reports.

The format: UTF-8, a header line, every non-NULL field in double quotes with inner quotes
doubled, NULL as an empty unquoted field, ISO dates and CRLF line ends. Spark's CSV writer
quotes either every field (NULLs included, so NULL and the empty string become the same
``""``) or only the fields that need it. So each record is formatted as one text column with
built-in string functions and written through the CSV writer with a separator that never
occurs in a record, which writes it verbatim. Every output part is a complete CSV file with
its own header, so any CSV reader can take the folder part by part; part files follow the
sort order, so reading them in name order gives the rows in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.sources.schemas import TABLES
from tillroll.sources.store import Store, store_from_frames

# A record is written as one field separated by this character, which the guard below keeps
# out of the data; the writer then has no reason to quote or alter it.
_RECORD_SEPARATOR = "\u0001"
# The reader stands this in for an unquoted empty field and turns it into NULL, so that a
# quoted empty field stays the empty string; the writer never lets the character through.
_UNQUOTED_EMPTY = "\u0000"
# Characters a line-based report cannot carry inside a value.
_FORBIDDEN = "[\r\n\u0000\u0001]"


def _quoted(column: str) -> Column:
    text = F.col(f"`{column}`").cast("string")
    checked = F.when(
        text.rlike(_FORBIDDEN),
        F.raise_error(F.lit(f"column {column} holds a line break or control character")),
    ).otherwise(text)
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(checked, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def csv_header(columns: Sequence[str]) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def csv_records(df: DataFrame) -> DataFrame:
    """One column of formatted records, named after the formatted header line."""
    return df.select(F.concat_ws(",", *[_quoted(c) for c in df.columns]).alias(csv_header(df.columns)))


def write_csv_report(df: DataFrame, path: str, sort_by: Sequence[str | Column] = ()) -> None:
    """Write ``df`` as CSV parts under ``path``, replacing what an earlier run left there.

    With ``sort_by``, rows are range-partitioned and sorted, so part files are in order.
    """
    rows = df.orderBy(*sort_by) if sort_by else df
    (
        csv_records(rows)
        .write.mode("overwrite")
        .options(
            header=True,
            sep=_RECORD_SEPARATOR,
            quote="",
            escapeQuotes=False,
            lineSep="\r\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue="",
            nullValue="",
            encoding="UTF-8",
        )
        .csv(path)
    )


def read_csv_report(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV in the exchange format with a fixed schema; a malformed line fails the job.

    Nothing is inferred: columns take the schema's names in order (the header line of each
    file is skipped) and strings keep every space and case. An unquoted empty field is NULL
    and ``""`` is the empty string.
    """
    return (
        spark.read.schema(schema)
        .options(
            header=True,
            enforceSchema=True,
            quote='"',
            escape='"',
            mode="FAILFAST",
            nullValue=_UNQUOTED_EMPTY,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            multiLine=multi_line,
            encoding="UTF-8",
            dateFormat="yyyy-MM-dd",
        )
        .csv(path)
    )


# A customer list in CSV: id, name and segment (under the header ``category``).
CUSTOMER_CSV_SCHEMA = StructType().add("cust_id", StringType()).add("cust_nm", StringType()).add("segment", StringType())


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The customer list from CSV (``cust_id, cust_nm, category``), segment named ``segment``."""
    return read_csv_report(spark, path, CUSTOMER_CSV_SCHEMA)


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One store table (``store_carts`` ...) from CSV in the exchange format, declared types."""
    schema, _ = TABLES[table]
    return read_csv_report(spark, path, schema)


def load_store_csv(spark: SparkSession, folder: str) -> Store:
    """The four store tables from ``<folder>/<table>`` CSV folders, as a :class:`Store`."""
    base = folder.rstrip("/")
    return store_from_frames(
        read_table_csv(spark, f"{base}/store_customers", "store_customers"),
        read_table_csv(spark, f"{base}/store_products", "store_products"),
        read_table_csv(spark, f"{base}/store_carts", "store_carts"),
        read_table_csv(spark, f"{base}/store_delivery", "store_delivery"),
    )
