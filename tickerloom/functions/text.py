"""Tokenization of post text into ticker candidates and words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, expr, lit, regexp_extract_all

from tickerloom.functions.literals import sql_string

LINE_TERMINATORS = (
    "\r\n",
    "\n",
    "\r",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
)


def strip_trailing_terminator(text: str) -> Column:
    """Remove one trailing line terminator. Null becomes an empty string."""
    cases = " ".join(
        f"WHEN endswith({text}, {sql_string(terminator)}) THEN left({text}, length({text}) - {len(terminator)})"
        for terminator in LINE_TERMINATORS
    )
    return expr(f"CASE WHEN {text} IS NULL THEN '' {cases} ELSE {text} END")


def character_class(characters: Iterable[str]) -> str:
    """Build a Java regex character class that matches exactly these characters."""
    return (
        "["
        + "".join(f"\\x{{{ord(character):x}}}" for character in sorted(set(characters)))
        + "]"
    )


def extract_symbol_candidates(
    text: str, alphabet: str, max_length: int, keep_lead: bool = False
) -> Column:
    """Extract the tokens that could be ticker symbols, in order of appearance.

    Tokens are space-delimited; if one contains ``$``, only the part after the last ``$`` is used. Only tokens of
    at most ``max_length`` characters from ``alphabet`` are returned, so ordinary words are never materialized.
    With ``keep_lead``, each token includes its leading space or ``$``.
    """
    if not alphabet:
        return array().cast("array<string>")
    pattern = f"[ $]({character_class(alphabet)}{{1,{max_length}}}+)(?![^ ])"
    padded = concat(lit(" "), strip_trailing_terminator(text))
    return regexp_extract_all(padded, lit(pattern), 0 if keep_lead else 1)


def words(text: str, limit: int | None = None) -> Column:
    """Extract runs of ASCII letters as lowercase words, keeping only the first ``limit`` if given.

    Lowercasing happens after matching, because some non-ASCII letters lowercase to ASCII ones.
    """
    matches = f"regexp_extract_all({text}, '[A-Za-z]+', 0)"
    limited_matches = matches if limit is None else f"slice({matches}, 1, {limit})"
    return expr(f"transform({limited_matches}, word -> lower(word))")
