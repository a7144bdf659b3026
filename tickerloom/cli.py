"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.models.forecasts import train_direction_model, train_range_model
from tickerloom.models.pretrained import onnx_scorer
from tickerloom.models.sentiment import SentimentModel, train_sentiment_model
from tickerloom.operators.sentiment import Scorer
from tickerloom.plans import (
    daily,
    dashboard,
    export,
    incremental,
    listing,
    posts,
    prices,
    produce,
    profiles,
    quotes,
)
from tickerloom.plans.backtest import run_sentiment_backtest
from tickerloom.plans.decode import decode_by_registry
from tickerloom.plans.merges import run_bars_merge, run_posts_merge
from tickerloom.plans.reach import update_author_reach
from tickerloom.plans.setup import set_up_store
from tickerloom.plans.stocks import run_stocks_job, run_ticker_info_job
from tickerloom.queries.catalog import reports
from tickerloom.session import build_session
from tickerloom.streaming.market import (
    stream_latest_indicators,
    stream_priced_mentions,
    stream_profiles,
)
from tickerloom.streaming.mentions import stream_mention_counts, stream_mood
from tickerloom.streaming.posts import stream_bursts, stream_first_states, stream_posts


def run_report(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a report on a directory of input tables. Show the first rows, or write all to a new Parquet directory."""
    if name not in reports():
        raise SystemExit(f"Unknown report {name!r}. See: tickerloom report --help")
    report_df = reports()[name](spark, data_dir)
    return report_df.write.parquet(output) if output else report_df


COMMANDS: dict[str, Callable[..., object]] = {
    "daily": daily.run_daily,
    "setup": set_up_store,
    "listing": listing.load_listing,
    "refresh-listing": listing.refresh_listing,
    "produce": produce.produce_posts,
    "posts": posts.run_posts_job,
    "posts-increment": incremental.run_posts_increment,
    "posts-backfill": posts.backfill_posts,
    "score-posts": posts.score_posts,
    "merge-posts": run_posts_merge,
    "merge-bars": run_bars_merge,
    "quarantine": posts.quarantine_messages,
    "decode": decode_by_registry,
    "fetch-quotes": quotes.fetch_quotes,
    "profiles": profiles.load_profiles,
    "split-profiles": profiles.split_profiles,
    "ticker-info": run_ticker_info_job,
    "stocks": run_stocks_job,
    "statistics": prices.run_statistics_job,
    "check-bars": prices.check_bars,
    "author-reach": update_author_reach,
    "publish": dashboard.publish_dashboard,
    "look-up": dashboard.look_up,
    "page": dashboard.serve_page,
    "backtest": run_sentiment_backtest,
    "export": export.export_table,
    "stream-posts": stream_posts,
    "stream-first-states": stream_first_states,
    "stream-bursts": stream_bursts,
    "stream-mentions": stream_mention_counts,
    "stream-mood": stream_mood,
    "stream-indicators": stream_latest_indicators,
    "stream-priced-mentions": stream_priced_mentions,
    "stream-profiles": stream_profiles,
    "train-sentiment": train_sentiment_model,
    "train-range": train_range_model,
    "train-direction": train_direction_model,
    "report": run_report,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split("=") for pair in text.split(","))
    }


# argparse settings for each option, keyed by the first type in the parameter's annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": _parse_timestamp},
    "Offsets": {"type": _parse_offsets},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Link forum posts to stock and fund data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print; 0 reads none",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.split(" | ")[0]],
                )
    report = subparsers.choices["report"]
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name:30}{function.__doc__}" for name, function in reports().items()
    )
    return parser


def _resolve_scorer(spec: str) -> str | Scorer:
    """Load a trained (``model:LOCATION``) or ONNX (``onnx:FOLDER``) model. Any other value names a lexicon."""
    kind, _, location = spec.partition(":")
    loaders = {"model": SentimentModel.load, "onnx": onnx_scorer}
    return loaders[kind](location) if kind in loaders else spec


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "sentiment" in options:
        options["sentiment"] = _resolve_scorer(options["sentiment"])
    job = COMMANDS[options.pop("command")]
    rows_to_show = options.pop("show")
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show)
