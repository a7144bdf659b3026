"""Dashboard views: the ticker list, post cards, fact tables, summaries and chart series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    expr,
    lit,
    max_by,
    nvl,
    when,
)

from tickerloom.functions.dates import format_utc_timestamp
from tickerloom.functions.literals import sql_in
from tickerloom.functions.numbers import (
    format_thousands,
    round_to_thousandths,
    format_percent,
)
from tickerloom.operators.bars import BAR_VALUE_COLUMNS
from tickerloom.operators.indicators import INDICATOR_COLUMNS
from tickerloom.operators.keyed import first_per_key, with_sums_before
from tickerloom.operators.mentions import count_mentions
from tickerloom.operators.messages import NULL_PLACEHOLDER
from tickerloom.operators.profiles import (
    FIELD_KEY,
    collect_profile_records,
    get_field_value,
)
from tickerloom.runtime import broadcast_if_small

# Counts and amounts displayed as integers with thousands separators.
THOUSANDS_SEPARATED_FIELDS = {
    "stock": (
        "fullTimeEmployees",
        "averageDailyVolume10Day",
        "marketCap",
        "sharesOutstanding",
        "sharesShort",
    ),
    "etf": ("averageDailyVolume10Day", "averageVolume", "totalAssets"),
}
# Maps each summary column to its source profile field and the security kinds it applies to.
SUMMARY_FIELDS = {
    "short_name": ("shortName", ("stock", "etf")),
    "industry": ("industry", ("stock",)),
    "sector": ("sector", ("stock",)),
    "website": ("website", ("stock",)),
    "legal_type": ("legalType", ("etf",)),
    "fund_family": ("fundFamily", ("etf",)),
    "category": ("category", ("etf",)),
    "summary": ("longBusinessSummary", ("stock", "etf")),
}


def ticker_list(mentions: DataFrame) -> DataFrame:
    """Return the mentioned tickers with their positions in the sorted selector. The first is the default.

    ``first_entry`` is the ticker's first position in a list that repeats each ticker once per post.
    """
    offsets = with_sums_before(
        count_mentions(mentions), [], ["ticker"], tickers=lit(1), entries=col("posts")
    )
    return offsets.selectExpr(
        "ticker",
        "posts",
        "tickers + 1 AS position",
        "entries + 1 AS first_entry",
        "tickers = 0 AS is_default",
    )


def _format_sentiment(prefix: str) -> Column:
    """Such as ``Positive, 66.67 %`` or ``Neutral, 100.0 %``; empty for a text without a score."""
    return nvl(
        concat(
            f"{prefix}_label", lit(", "), format_percent(f"{prefix}_score"), lit(" %")
        ),
        lit(""),
    )


def cards(scored_mentions: DataFrame) -> DataFrame:
    """Build the card display strings for each ticker and post. The strings are never null."""
    return scored_mentions.select(
        "ticker",
        "id",
        expr("nvl(title, '') AS title"),
        _format_sentiment("title").alias("title_line"),
        _format_sentiment("selftext").alias("text_line"),
        nvl(format_utc_timestamp("created_utc"), lit(NULL_PLACEHOLDER)).alias("posted"),
        expr(f"nvl(string(score), '{NULL_PLACEHOLDER}') AS score_text"),
        expr(f"nvl(string(num_comments), '{NULL_PLACEHOLDER}') AS comments_text"),
        expr(f"nvl(author, '{NULL_PLACEHOLDER}') AS author"),
        expr("nvl(selftext, '') AS body"),
    )


def fact_table(profile_fields: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per stored symbol and label of its kind, with the value rounded or formatted for display."""
    return _format_facts(collect_profile_records(profile_fields), labels)


def preferred_fact_table(profile_fields: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each symbol's fact table from its stock profile, falling back to its ETF profile."""
    return _format_facts(
        _deduplicate_preferring_stock(collect_profile_records(profile_fields)), labels
    )


def _deduplicate_preferring_stock(profiles: DataFrame) -> DataFrame:
    return first_per_key(profiles, ["symbol"], [expr("kind != 'stock'")])


def _format_facts(records: DataFrame, labels: DataFrame) -> DataFrame:
    use_separators = " OR ".join(
        f"(kind = '{kind}' AND {sql_in('field', names)})"
        for kind, names in THOUSANDS_SEPARATED_FIELDS.items()
    )
    number_text = when(col("is_grouped"), nvl(format_thousands("rounded"), lit("")))
    return (
        records.join(broadcast_if_small(labels, labels.count()), "kind")
        .selectExpr(
            "* EXCEPT (cells)",
            "cells[field] AS cell",
            f"{use_separators} AS is_grouped",
        )
        .selectExpr("*", "round(cell.num_value, 2) AS rounded")
        .select(
            *FIELD_KEY,
            "ordinal",
            "label",
            expr("IF(is_grouped, NULL, rounded) AS num_value"),
            coalesce(
                "cell.text_value",
                date_format("cell.date_value", "dd/MM/yyyy"),
                number_text,
            ).alias("shown"),
        )
    )


def summaries(profile_fields: DataFrame) -> DataFrame:
    """Return each symbol's name and description from its stock profile, falling back to its ETF profile."""
    source_fields = ["quoteType", *(field for field, _ in SUMMARY_FIELDS.values())]
    summaries_by_kind = (
        profile_fields.filter(sql_in("field", source_fields))
        .groupBy("symbol", "kind")
        .agg(
            *(
                get_field_value(
                    field, f"IF({sql_in('kind', kinds)}, text_value, NULL)"
                ).alias(column)
                for column, (field, kinds) in SUMMARY_FIELDS.items()
            )
        )
    )
    return _deduplicate_preferring_stock(summaries_by_kind)


def chart_series(
    indicators: DataFrame, hidden_dates: Sequence[date | str] = ()
) -> DataFrame:
    """Round indicator rows for plotting and add the volume and MACD bar colors.

    ``hidden_dates`` are market holidays to exclude from the axis: specific dates, or ``MM-dd`` to recur annually.
    The input series already excludes weekends.
    """
    for pattern in ("yyyy-MM-dd", "MM-dd") if hidden_dates else ():
        indicators = indicators.filter(
            ~date_format("date", pattern).isin(list(map(str, hidden_dates)))
        )
    rounded_columns = {
        column: round_to_thousandths(column)
        for column in (*BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)
    }
    return indicators.withColumns(rounded_columns).selectExpr(
        "*",
        "IF(open <= close, 'green', 'red') AS volume_color",
        "IF(macd_hist >= 0, 'green', 'red') AS macd_color",
    )


def page_index(
    tickers: DataFrame, descriptions: DataFrame, facts: DataFrame, charts: DataFrame
) -> DataFrame:
    """Summarize the contents of each ticker's page from the published views."""
    fact_counts = facts.groupBy("ticker").agg(
        expr("count_if(num_value IS NOT NULL OR shown != '') AS facts")
    )
    chart_stats = charts.groupBy("ticker").agg(
        count("*").alias("chart_rows"),
        F.max("date").alias("last_date"),
        max_by("exact_close", "date").alias("last_close"),
    )
    return (
        tickers.select("ticker", "position", "posts")
        .join(descriptions.select("ticker", "kind", "short_name"), "ticker", "left")
        .join(fact_counts, "ticker", "left")
        .join(chart_stats, "ticker", "left")
        .fillna(0, ["facts", "chart_rows"])
    )


def page_items(
    description: DataFrame, facts: DataFrame, post_cards: DataFrame, chart: DataFrame
) -> DataFrame:
    """Union a single ticker's views into one row per page ``section`` and ``item``."""
    sections = {
        "fact": facts.selectExpr("field AS item", "label", "shown", "num_value"),
        "summary": description.unpivot(
            [], ["kind", *SUMMARY_FIELDS], "item", "shown"
        ).dropna(),
        "post": post_cards.selectExpr(
            "id AS item", "title AS label", "title_line AS shown"
        ),
        "chart": chart.selectExpr(
            "string(date) AS item", "macd_color AS shown", "close AS num_value"
        ),
    }
    section_dfs = (
        df.select(lit(section).alias("section"), "*")
        for section, df in sections.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
