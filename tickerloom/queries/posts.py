"""Reports on posts, ticker mentions and sentiment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import mentions, posts
from tickerloom.operators.dashboard import cards, ticker_list
from tickerloom.operators.sentiment import Scorer, as_sentiment_sets, evaluate_scorer
from tickerloom.plans.listing import load_listing
from tickerloom.plans.merges import merge_fetched_posts
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.listing import write_listing_csv
from tickerloom.sources.tables import FORUM_POSTS, LABELED_SENTENCES, LISTED_SYMBOLS


def listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol table from a CSV export of the listing."""
    csv_path = new_scratch_location(spark, "listing")
    write_listing_csv(LISTED_SYMBOLS.load(spark, data_dir), csv_path)
    return load_listing(spark, csv=csv_path, store=new_scratch_location(spark, "store"))


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and mentioned ticker."""
    return inputs.mentions(spark, data_dir).select(
        "ticker", "id", "created_utc", "in_title", "in_selftext"
    )


def post_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's tickers in order of first appearance."""
    return mentions.extract_latest_cashtags(
        FORUM_POSTS.load(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


def ticker_dropdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's ticker dropdown."""
    return ticker_list(inputs.mentions(spark, data_dir))


def posts_of_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "ZORQ"
) -> DataFrame:
    """Return all posts that mention the given ticker."""
    posts_df = FORUM_POSTS.load(spark, data_dir).drop("url", "permalink")
    return mentions.get_posts_by_ticker(
        posts_df, inputs.dictionary(spark, data_dir), ticker
    ).drop("fetched_at")


def post_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score the sentiment of each post's title and body, using the word list scorer by default."""
    return posts.score_post_sentiment(
        FORUM_POSTS.load(spark, data_dir),
        scorer or inputs.load_word_list_scorer(spark, data_dir),
    )


def post_sentiment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post's sentiment as string sets for export to a wide-column store."""
    return as_sentiment_sets(post_sentiment(spark, data_dir), "title", "selftext")


def post_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard card for each post and mentioned ticker."""
    return cards(inputs.load_scored_mentions(spark, data_dir, "title", "selftext"))


def top_posts_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forum's top 25 posts for the last hour, day, week, month and year, and for all time."""
    return posts.get_top_posts(FORUM_POSTS.load(spark, data_dir))


def top_posts_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts for each ticker."""
    return mentions.get_top_posts_per_ticker(inputs.mentions(spark, data_dir))


def posts_upsert(
    spark: SparkSession, data_dir: str, second_load: datetime = inputs.SECOND_LOAD_START
) -> DataFrame:
    """Upsert posts in two batches and return each stored post with its merge action from the second batch."""
    first_batch_df, second_batch_df = inputs.split_loads(
        FORUM_POSTS.load(spark, data_dir), second_load
    )
    store = inputs.create_scratch_store(spark)
    merge_fetched_posts(first_batch_df, store)
    return merge_fetched_posts(second_batch_df, store)


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each post's title, body and author."""
    return posts.build_edit_history(FORUM_POSTS.load(spark, data_dir))


def cashtag_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted cashtags, and listed symbols that mostly match as plain words."""
    return mentions.audit_dictionary(
        FORUM_POSTS.load(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


def sentiment_scorer_evaluation(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Evaluate a scorer against the labeled sentences, using the word list scorer by default."""
    return evaluate_scorer(
        LABELED_SENTENCES.load(spark, data_dir),
        scorer or inputs.load_word_list_scorer(spark, data_dir),
    )
