"""CSV reader and writer for the exchange listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.tables import LISTED_SYMBOLS

# RFC 4180: a quote is escaped by doubling it, and backslashes and spaces are ordinary characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def write_listing_csv(listing: DataFrame, location: str) -> None:
    """Write the listing to a new directory of CSV files."""
    listing.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(location)


def read_listing_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read listing files as string columns. Only empty fields become null, so the symbol ``NA`` is preserved."""
    rows = (
        spark.read.schema(LISTED_SYMBOLS.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(location)
    )
    return rows.selectExpr(
        *(f"nullif({column}, '') AS {column}" for column in rows.columns)
    )
