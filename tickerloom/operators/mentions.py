"""Extract ticker mentions from posts.

A post mentions a symbol when a token in its title or body matches it exactly. Tokens are space-delimited
and start after their last ``$``; a single trailing line terminator in the text is ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tickerloom.functions.text import extract_symbol_candidates
from tickerloom.operators.keyed import first_per_key, top_n_per_key
from tickerloom.operators.posts import get_latest_posts
from tickerloom.operators.sentiment import Scorer, score_texts
from tickerloom.operators.symbols import SymbolDictionary

# The audit treats up to this many uppercase letters after a dollar sign as a symbol, listed or not.
MAX_CASHTAG_LENGTH = 6


def _with_candidates(posts: DataFrame, dictionary: SymbolDictionary) -> DataFrame:
    return posts.withColumns(
        {
            "_title": dictionary.candidates("title"),
            "_body": dictionary.candidates("selftext"),
        }
    )


def extract_latest_mentions(
    fetches: DataFrame,
    dictionary: SymbolDictionary,
    scorer: Scorer | None = None,
    scored_cols: Sequence[str] = ("title",),
) -> DataFrame:
    """Return one row per ticker and post, based on each post's latest fetch.

    Each row has ``ticker``, ``in_title``, ``in_selftext`` and the post's columns, plus the sentiment of
    ``scored_cols`` if a ``scorer`` is given. Candidates are extracted during the scan, so the shuffle that
    selects the latest fetch includes only the candidates and the columns used downstream.
    """
    return _extract_post_mentions(
        get_latest_posts(_with_candidates(fetches, dictionary)),
        dictionary,
        scorer,
        scored_cols,
    )


def extract_first_fetch_mentions(
    fetches: DataFrame, dictionary: SymbolDictionary, scorer: Scorer
) -> DataFrame:
    """Like ``extract_latest_mentions`` with title sentiment, but based on each post's first fetch."""
    first_fetches = first_per_key(
        _with_candidates(fetches, dictionary), ["id"], ["fetched_at"]
    )
    return _extract_post_mentions(first_fetches, dictionary, scorer, ["title"])


def _extract_post_mentions(
    posts: DataFrame,
    dictionary: SymbolDictionary,
    scorer: Scorer | None,
    scored_cols: Sequence[str],
) -> DataFrame:
    posts = posts.filter("size(_title) + size(_body) > 0")
    if scorer is not None:
        posts = score_texts(posts, scorer, *scored_cols)
    # Flag title tickers by array position to avoid scanning a long watch list once per ticker.
    exploded = posts.selectExpr(
        "* EXCEPT (_title, _body)",
        "size(array_except(_title, _body)) AS _title_only",
        "size(array_distinct(_title)) AS _titled",
        "array_distinct(concat(array_except(_title, _body), _title, _body)) AS _candidates",
    ).selectExpr(
        "* EXCEPT (_candidates)", "posexplode_outer(_candidates) AS (_place, ticker)"
    )
    return dictionary.keep_listed(exploded).selectExpr(
        "* EXCEPT (_place, _titled, _title_only)",
        "_place < _titled AS in_title",
        "_place >= _title_only AS in_selftext",
    )


def explode_mentions(
    df: DataFrame, dictionary: SymbolDictionary, *text_cols: str
) -> DataFrame:
    """Explode each row into one row per ``ticker`` mentioned in ``text_cols``. Supports streaming DataFrames."""
    candidates = array_distinct(concat(*map(dictionary.candidates, text_cols)))
    return dictionary.keep_listed(df.withColumn("ticker", explode(candidates)))


def with_cashtags(
    posts: DataFrame, dictionary: SymbolDictionary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``cashtags`` (distinct, in order of appearance) and ``occurrences`` to posts with unique ids.

    If ``keep`` is given, only those input columns are shuffled and returned.
    """
    return _resolve_candidates(
        _with_candidates(posts, dictionary), dictionary, keep or posts.columns
    )


def extract_latest_cashtags(
    fetches: DataFrame, dictionary: SymbolDictionary, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Like ``with_cashtags`` for each post's latest fetch. Only input columns in ``keep`` are shuffled and returned."""
    return _resolve_candidates(
        get_latest_posts(_with_candidates(fetches, dictionary)), dictionary, keep
    )


def _resolve_candidates(
    posts: DataFrame, dictionary: SymbolDictionary, keep: Sequence[str]
) -> DataFrame:
    """Look up each post's candidates and aggregate the listed symbols into one row per post.

    The post's columns are attached to its first candidate row, so the input is read once and no self-join is
    needed. With a broadcast dictionary, input already partitioned by id is not shuffled.
    """
    exploded = posts.selectExpr(
        "*", "posexplode_outer(concat(_title, _body)) AS (_place, _piece)"
    ).select(
        "id",
        "_place",
        # Avoid null-key skew from posts without candidates. The substitute never matches: no symbol contains a space.
        expr("nvl(_piece, ' ' || id) AS ticker"),
        when(expr("nvl(_place, 0) = 0"), struct(*keep)).alias("_post"),
    )
    return (
        dictionary.flag_listed(exploded)
        .groupBy("id")
        .agg(
            # Unlike first(), this doesn't copy the post's text for each additional candidate.
            expr("collect_list(_post)[0] AS _post"),
            expr(
                "sort_array(collect_list(IF(listed, struct(_place, ticker), NULL))).ticker AS _found"
            ),
        )
        .selectExpr(
            "_post.*",
            "array_distinct(_found) AS cashtags",
            "size(_found) AS occurrences",
        )
    )


def get_posts_by_ticker(
    fetches: DataFrame, dictionary: SymbolDictionary, ticker: str
) -> DataFrame:
    """Return the posts whose latest fetch mentions ``ticker``, with all their cashtags sorted."""
    # A substring prefilter drops most text during the scan; finding the latest fetch needs only two narrow columns.
    latest_fetch_times = fetches.groupBy("id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    prefiltered = fetches.filter(
        F.col("title").contains(ticker) | F.col("selftext").contains(ticker)
    )
    return (
        extract_latest_cashtags(prefiltered, dictionary, fetches.columns)
        .filter(array_contains("cashtags", lit(ticker)))
        .join(latest_fetch_times, ["id", "fetched_at"], "left_semi")
        .withColumn("cashtags", sort_array("cashtags"))
        .drop("occurrences")
    )


def explode_cashtags(posts: DataFrame) -> DataFrame:
    """Explode the existing ``cashtags`` column into one row per ticker and post."""
    return posts.selectExpr("explode(cashtags) AS ticker", "* EXCEPT (cashtags)")


def get_mentioned_tickers(mentions: DataFrame) -> DataFrame:
    """Return the distinct mentioned tickers."""
    return mentions.select("ticker").distinct()


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Count the ``posts`` that mention each ticker."""
    return mentions.groupBy("ticker").agg(count("*").alias("posts"))


def get_top_posts_per_ticker(mentions: DataFrame, limit: int = 5) -> DataFrame:
    """Return each ticker's top posts, ranked by score and then by comment count."""
    top_posts = top_n_per_key(
        mentions, ["ticker"], [desc("score"), desc("num_comments"), "id"], limit
    )
    return top_posts.select("ticker", "rank", "id", "score", "num_comments", "title")


def find_coverage_gaps(
    mentions: DataFrame, bars: DataFrame, accepted_profiles: DataFrame
) -> DataFrame:
    """Find mentioned tickers that are missing bars, an accepted profile, or both."""
    ticker_sources = (
        mentions.selectExpr("ticker", "'post' AS source", "created_utc")
        .unionByName(
            bars.selectExpr("ticker", "'bar' AS source"), allowMissingColumns=True
        )
        .unionByName(
            accepted_profiles.selectExpr("symbol AS ticker", "'profile' AS source"),
            allowMissingColumns=True,
        )
    )
    return (
        ticker_sources.groupBy("ticker")
        .agg(
            expr("count_if(source = 'post') AS posts"),
            expr("max(created_utc) AS last_mention"),
            expr("bool_or(source = 'bar') AS has_bars"),
            expr("bool_or(source = 'profile') AS has_profile"),
        )
        .filter("posts > 0 AND NOT (has_bars AND has_profile)")
    )


def audit_dictionary(
    fetches: DataFrame, dictionary: SymbolDictionary, min_posts: int = 10
) -> DataFrame:
    """Flag unlisted cashtags, and listed symbols that have a ``$`` prefix in under a quarter of their posts."""
    alphabet = dictionary.alphabet + string.ascii_uppercase
    max_length = max(dictionary.longest, MAX_CASHTAG_LENGTH)
    candidates = concat(
        *(
            extract_symbol_candidates(col, alphabet, max_length, keep_lead=True)
            for col in ("title", "selftext")
        )
    )
    post_candidates = (
        get_latest_posts(fetches.withColumn("found", array_distinct(candidates)))
        .selectExpr("id", "explode(found) AS piece")
        .groupBy("id", expr("substring(piece, 2) AS ticker"))
        .agg(expr("bool_or(startswith(piece, '$')) AS tagged"))
    )
    return (
        dictionary.flag_listed(post_candidates)
        .filter(
            rf"listed OR (tagged AND ticker RLIKE r'\A[A-Z]{{1,{MAX_CASHTAG_LENGTH}}}\z')"
        )
        .groupBy(F.col("ticker").alias("token"), "listed")
        .agg(count("*").alias("posts"), count_if("tagged").alias("tagged_posts"))
        .selectExpr(
            "* EXCEPT (listed)",
            f"""CASE WHEN listed IS NULL THEN 'unlisted'
                     WHEN posts >= {min_posts:d} AND 4 * tagged_posts < posts THEN 'ambiguous'
                     ELSE 'ok' END AS verdict""",
        )
    )
