"""Jobs that depend only on the fetched price history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.bars import (
    BAR_KEY,
    current_bars,
    faulty_bars,
    fill_business_days,
    flag_bar_quality,
    quality_report,
)
from tickerloom.operators.price_statistics import (
    STATISTIC_PERIODS,
    compute_close_extremes,
)
from tickerloom.runtime import cached, run_together
from tickerloom.sources.store import Store
from tickerloom.sources.tables import PRICE_BARS


def run_statistics_job(spark: SparkSession, *, bars: str, output: str) -> DataFrame:
    """Overwrite the yearly, monthly and weekly tables of highest and lowest closes, and return their union."""
    tables = Store(spark, output)
    key_columns = ["ticker", "year", "period_no"]

    def write_period(period: str) -> DataFrame:
        period_extremes = extremes.filter(col("period") == period).repartitionByRange(
            *key_columns
        )
        return tables.table(f"{period}ly_extremes", key_columns).replace(
            period_extremes
        )

    with cached(
        compute_close_extremes(
            fill_business_days(current_bars(PRICE_BARS.read(spark, bars)))
        )
    ) as extremes:
        return reduce(
            DataFrame.union,
            run_together(
                spark, *(partial(write_period, period) for period in STATISTIC_PERIODS)
            ),
        )


def check_bars(spark: SparkSession, *, bars: str, output: str) -> DataFrame:
    """Write bars that fail quality checks to ``faulty_bars``, and store and return a quality report per ticker."""
    tables = Store(spark, output)
    with cached(flag_bar_quality(PRICE_BARS.read(spark, bars))) as flagged_bars:
        report, _ = run_together(
            spark,
            lambda: tables.table("bar_quality", ["ticker"]).replace(
                quality_report(flagged_bars)
            ),
            lambda: tables.table("faulty_bars", BAR_KEY).replace(
                faulty_bars(flagged_bars)
            ),
        )
    return report
