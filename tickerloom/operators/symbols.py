"""Clean the exchange listing and use it as the ticker dictionary."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from tickerloom.functions.text import extract_symbol_candidates

# A dictionary whose estimated in-memory size exceeds this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 48
# The shuffle join salts each ticker across this many partitions, which adaptive execution can split further.
NUM_SALTS = 16


@dataclass(frozen=True)
class SymbolDictionary:
    """The listed symbols, with their alphabet and maximum length.

    The alphabet and maximum length let a scan prefilter text to the few tokens that could be
    symbols. Only those candidates are shuffled and joined with the symbols, so the matching cost
    per post is independent of the listing size.
    """

    symbols: DataFrame
    alphabet: str
    longest: int
    fits_broadcast: bool

    @classmethod
    def from_listing(
        cls, listing: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> SymbolDictionary:
        """Build the dictionary from a listing, excluding symbols with a space or ``$``, which no token can match."""
        symbols = listing.filter(r"symbol RLIKE r'\A[^ $]+\z'").selectExpr(
            "symbol AS ticker"
        )
        stats = (
            symbols.selectExpr(
                "ticker",
                "posexplode(regexp_extract_all(ticker, '(?s).', 0)) AS (place, letter)",
            )
            .selectExpr(
                "array_join(collect_set(letter), '') AS alphabet",
                "nvl(max(place) + 1, 0) AS longest",
                f"nvl(sum(IF(place = 0, octet_length(ticker) + {_BYTES_PER_ENTRY}, 0)), 0) AS size",
            )
            .first()
        )
        return cls(
            symbols, stats.alphabet, stats.longest, stats.size <= max_broadcast_bytes
        )

    def candidates(self, text_col: str) -> Column:
        """Extract the candidate symbol tokens from a text column, in order of appearance."""
        return extract_symbol_candidates(text_col, self.alphabet, self.longest)

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ticker is listed. Expects post ``id`` and ``ticker`` columns."""
        return self._join(df, self.symbols, "left_semi")

    def flag_listed(self, df: DataFrame) -> DataFrame:
        """Add ``listed``: true for listed tickers, null otherwise. Expects post ``id`` and ``ticker`` columns."""
        return self._join(
            df, self.symbols.distinct().withColumn("listed", lit(True)), "left"
        )

    def _join(self, df: DataFrame, symbols: DataFrame, how: str) -> DataFrame:
        if self.fits_broadcast:
            return df.join(broadcast(symbols), "ticker", how)
        replicated_symbols = symbols.selectExpr(
            "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
        )
        salted = df.selectExpr("*", f"pmod(hash(id), {NUM_SALTS}) AS _salt")
        return salted.join(replicated_symbols, ["ticker", "_salt"], how).drop("_salt")


def build_symbol_table(listing: DataFrame) -> DataFrame:
    """Aggregate the listing into one row per symbol."""
    return (
        listing.filter("symbol != ''")
        .distinct()
        .groupBy("symbol")
        .agg(
            count("*").alias("listings"),
            expr("min(nullif(name, '')) AS name"),
            expr("bool_or(asset_type <=> 'ETF') AS is_etf"),
            expr("bool_or(status <=> 'Active') AS is_active"),
            F.min(_parse_strict_date("ipo_date")).alias("first_ipo"),
            F.max(_parse_strict_date("delisting_date")).alias("last_delisting"),
        )
    )


def filter_listed_on(listing: DataFrame, as_of: date) -> DataFrame:
    """Drop rows not yet listed or already delisted on ``as_of``. Null or invalid dates never exclude a row."""
    is_unlisted = (_parse_strict_date("ipo_date") > as_of) | (
        _parse_strict_date("delisting_date") <= as_of
    )
    return listing.filter(~is_unlisted.eqNullSafe(True))


def find_rows_without_symbol(listing: DataFrame) -> DataFrame:
    """Return the distinct rows that ``build_symbol_table`` drops for lacking a symbol, counted in ``copies``."""
    return (
        listing.filter("nvl(symbol, '') = ''")
        .groupBy(*listing.columns)
        .agg(count("*").alias("copies"))
    )


def _parse_strict_date(column: str) -> Column:
    return expr(
        rf"CASE WHEN {column} RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z' THEN try_cast({column} AS date) END"
    )
