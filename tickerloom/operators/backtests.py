"""Backtests for indicator and forum sentiment strategies. Transaction costs are not modeled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lead,
    lit,
    product,
    signum,
    struct,
    unix_date,
)

from tickerloom.functions.dates import utc_day
from tickerloom.operators.bars import BAR_KEY, ticker_date_window
from tickerloom.operators.indicators import with_triggered_signals

# Each strategy's buy signal and sell signal.
STRATEGIES = {
    "rsi": ("oversold", "overbought"),
    "macd": ("macd_up", "macd_down"),
    "cross": ("golden_cross", "death_cross"),
    "bands": ("below_band", "above_band"),
}


def indicator_trades(indicators: DataFrame) -> DataFrame:
    """Simulate the trades of every strategy on an indicator table."""
    orders_sql = ", ".join(
        f"struct('{name}' AS strategy, CASE WHEN array_contains(fired, '{buy_signal}') THEN true "
        f"WHEN array_contains(fired, '{sell_signal}') THEN false END AS buy)"
        for name, (buy_signal, sell_signal) in STRATEGIES.items()
    )
    return orders_to_trades(
        with_triggered_signals(indicators).selectExpr(
            "ticker", "date", "close", f"inline(array({orders_sql}))"
        )
    )


def orders_to_trades(orders: DataFrame) -> DataFrame:
    """Convert daily orders per ticker and strategy to one row per trade. ``buy`` is true, false (sell) or null.

    Orders are filled at the next positive close to avoid look-ahead bias. At most one trade is open at a
    time, and a trade that is never closed is marked to market at the last price.
    """
    window_sql = "PARTITION BY ticker, strategy ORDER BY date"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        orders.selectExpr("*", "IF(close > 0, struct(date, close), NULL) AS price")
        .selectExpr(
            "*", f"last(price, true) OVER ({window_sql} DESC {preceding_frame}) AS fill"
        )
        .selectExpr("* EXCEPT (buy)", "IF(fill IS NULL, NULL, buy) AS buy")
        .selectExpr(
            "*",
            f"nvl(last(buy, true) OVER ({window_sql} {preceding_frame}), false) AS held",
        )
        .selectExpr(
            "*", f"int(count_if(buy AND NOT held) OVER ({window_sql})) AS trade_no"
        )
        .filter("held OR buy")
        .groupBy("ticker", "strategy", "trade_no")
        .agg(
            expr("min(fill) AS entry"),
            expr("nvl(max(fill) FILTER (WHERE NOT buy), max(price)) AS exit"),
            expr("bool_and(buy) AS is_open"),
            expr("min(price.close) FILTER (WHERE held) AS lowest"),
        )
        .selectExpr(
            "ticker",
            "strategy",
            "trade_no",
            *(
                f"{leg}.{field} AS {leg}_{field}"
                for leg in ("entry", "exit")
                for field in ("date", "close")
            ),
            "is_open",
            "exit.close / entry.close - 1 AS gain",
            "1 - least(lowest, entry.close, exit.close) / entry.close AS worst_loss",
        )
    )


def sentiment_positions(
    first_fetch_mentions: DataFrame, bars: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Return the ``position`` (1 long, -1 short) held until the next bar and its ``gain``, per ticker and bar.

    The position is the sign of net sentiment (positive minus negative titles) fetched in the preceding ``lookback_days``.
    """
    if lookback_days < 1:
        raise ValueError("The look-back must be at least one day.")
    net_sentiment = first_fetch_mentions.groupBy(
        "ticker", utc_day("fetched_at").alias("date")
    ).agg(
        expr(
            "count_if(title_label = 'Positive') - count_if(title_label = 'Negative') AS balance"
        )
    )
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        bars.filter("close > 0")
        .select("ticker", "date", "close")
        .unionByName(net_sentiment, allowMissingColumns=True)
        .withColumn(
            "position", signum(F.sum("balance").over(lookback_window)).cast("int")
        )
        .filter("close IS NOT NULL")
        .withColumn("next", lead(struct("date", "close")).over(ticker_date_window()))
        .filter("position != 0 AND next IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "position",
            "next.date AS end_date",
            "position * (next.close / close - 1) AS gain",
        )
    )


def daily_results(positions: DataFrame) -> DataFrame:
    """Compute the mean return, equity curve (starting from 1) and drawdown by position end date."""
    # The unpartitioned window stays small: one row per calendar day, regardless of the number of tickers.
    cumulative_window = Window.orderBy("date")
    return (
        positions.groupBy(col("end_date").alias("date"))
        .agg(
            expr("count_if(position > 0) AS longs"),
            expr("count_if(position < 0) AS shorts"),
            avg("gain").alias("day_return"),
        )
        .withColumn(
            "equity",
            product(expr("greatest(0, 1 + day_return)")).over(cumulative_window),
        )
        .withColumn(
            "drawdown",
            1
            - col("equity") / greatest(F.max("equity").over(cumulative_window), lit(1)),
        )
    )
