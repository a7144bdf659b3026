"""Small input tables covering edge cases. All posts, authors, prices and corrupted messages are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

from tests.building import at, encode_post, generate_weekdays

COMMON_SYMBOLS = ["ZORQ", "QV", "QV.B", "A", "NA", "JX-WS"]
RARE_SYMBOLS = [
    "zq",
    "É",
    "Q😀",
    "Q\N{FULLWIDTH TILDE}",
    "[X]",
    "B\\'",
    "^{}",
    "LONGSYMBOL",
    "T\n",
    "FLAT",
    "NODATA",
]
CHAIN_SYMBOLS = [f"C{number:02d}" for number in range(24)]
WATCHLIST_SYMBOLS = [f"W{number}" for number in range(80)]
UNMATCHABLE_SYMBOLS = [None, "", " ", "Q WI", "$Q", "${x}"]
NEAR_MISSES = ["QV,", "(QV)", "qv", "QV\t", "QVxB", "QV\xa0A"]
CASHTAG_CASES = ["$A$QV", "$$QV", "x$QV", "$", "$NOPE", "NOPE", "$TOOLONG"]
WORD_SCORES = {
    "good": 1,
    "great": 2,
    "bad": -1,
    "weak": -3,
    "plain": 0,
    "it's": 1,
    "UP": 1,
    "": 1,
    "${env:X}": -1,
}
FILLER_WORDS = [
    "good",
    "GOOD!",
    "great",
    "bad",
    "Bad-bad",
    "wea\N{KELVIN SIGN}",
    "plain",
    "up",
    "it's",
    "égood",
    "the",
    "",
]
TEXT_ENDINGS = [
    "",
    "",
    "",
    "\n",
    "\r\n",
    "\r",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
    "\n\n",
    "\n\r",
    " ",
]
AUTHORS = ["bot", "bot", "bot", "ann", "Ann", "", "None", "zoë", None]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    tables = {
        "forum_posts": _forum_posts(rng),
        "post_log": _post_log(rng),
        "schema_versions": _schema_versions(),
        "listed_symbols": _listed_symbols(rng),
        "price_bars": _price_bars(rng),
        "ticker_profiles": _ticker_profiles(rng),
        "fact_labels": _fact_labels(),
        "sentiment_words": [
            {"word": word, "polarity": polarity}
            for word, polarity in WORD_SCORES.items()
        ],
        "labeled_sentences": _labeled_sentences(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", " ", "\n", "T\n\n", "plain " * 510 + "bad good good good QV"]
        )
    tokens = (
        3 * COMMON_SYMBOLS
        + [f"${symbol}" for symbol in COMMON_SYMBOLS[:3]]
        + RARE_SYMBOLS
        + NEAR_MISSES
        + CASHTAG_CASES
        + 3 * FILLER_WORDS
    )
    return " ".join(rng.choices(tokens, k=rng.randint(1, 6))) + rng.choice(TEXT_ENDINGS)


def _forum_posts(rng: Random) -> list[dict]:
    days = [
        "2024-02-29",
        "2024-03-10",
        "2024-09-30",
        "2024-11-30",
        "2024-12-29",
        "2025-02-27",
        "2025-03-30",
    ]
    symbol_pairs = [
        f"{left} {right}"
        for left, right in zip(
            CHAIN_SYMBOLS[::2] + CHAIN_SYMBOLS[1::2],
            CHAIN_SYMBOLS[2::2] + CHAIN_SYMBOLS[1::2],
        )
    ]
    fixed_texts = 3 * symbol_pairs + [
        " ".join(WATCHLIST_SYMBOLS[start:]) for start in (0, 0, 3, 70)
    ]
    rows = []
    for index in range(400):
        created_at = at(rng.choice(days)) + timedelta(
            minutes=30 * rng.randint(0, 95), microseconds=index % 7 // 6
        )
        post = {
            "id": rng.choice(["p", "P", "é"]) + str(index) if index else "",
            "created_utc": created_at,
        }
        post |= {
            "title": _random_text(rng),
            "selftext": _random_text(rng),
            "author": rng.choice(AUTHORS),
        }
        for hours in sorted(rng.sample([-1, 0, 6, 24, 25, 900], rng.randint(1, 3))):
            if rng.random() < 0.3:
                post |= {
                    rng.choice(["title", "selftext"]): _random_text(rng),
                    "author": rng.choice(AUTHORS),
                }
            if rng.random() < 0.05:
                post["created_utc"] -= timedelta(hours=13)
            if index >= 400 - len(fixed_texts):
                post |= {"title": None, "selftext": fixed_texts[399 - index]}
            counts = [None, -3, 0, 1, 7, 7, 2**31 - 1]
            snapshot = {
                "fetched_at": created_at + timedelta(hours=hours),
                "forum": rng.choice(["one", "One", ""]),
            }
            snapshot |= {
                "score": rng.choice(counts),
                "num_comments": rng.choice(counts),
                "url": rng.choice([None, "u"]),
            }
            rows += [post | snapshot] * rng.choice([1, 1, 1, 3])
    start_time = at("2024-06-01")
    for minute in range(300):
        edit = {
            "title": ["QV good", "QV good", None, ""][minute // 40 % 4],
            "score": rng.choice([None, minute]),
        }
        rows.append(
            {
                "id": "hot",
                "fetched_at": start_time + timedelta(minutes=minute),
                "created_utc": start_time,
                "forum": "one",
                **edit,
            }
        )
    pre_epoch = at("1969-12-31 23:59:59.5")
    return [
        *rows,
        {
            "id": "old",
            "fetched_at": pre_epoch,
            "created_utc": pre_epoch,
            "forum": "one",
            "title": "QV",
            "author": "bot",
        },
    ]


def _post_log(rng: Random) -> list[dict]:
    numbers = ["7", " -7 ", "+7", "007", "None", "", "12.0", "1,024"]
    numbers += ["2147483647", "2147483648", "7\n", "\t7", "٧", "-"]
    timestamps = [
        "1703804400.0",
        " 5 ",
        "5.",
        ".5",
        "-5",
        "1e9",
        "253402300799.9",
        "253402300800",
        "9" * 30,
        "0.999",
        "5\n",
    ]
    permalinks = ["/r/x/comments/1/", "/r//c", "/r", "", "/r/", "a/b/C"]
    valid_message = encode_post(id="cut", title="QV")
    payloads = [
        None,
        b"",
        b"\0\0\0\0",
        b"\0\0\0\0\x09",
        b"\1" + valid_message[1:],
        valid_message + b"\0",
        encode_post(id=""),
    ]
    payloads += [valid_message[:size] for size in (6, 9, len(valid_message) - 1)]
    payloads += [
        encode_post(id="x", title=invalid_utf8)
        for invalid_utf8 in (b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82")
    ]
    # Replace the id's length prefix with negative, padded, oversized and unterminated varints.
    lengths = [b"\x05", b"\x86\x00", b"\x86" + b"\x80" * 8 + b"\0"]
    lengths += [b"\x86\x80\x80\x80\x80\x01", b"\xfe\xff\xff\xff\x0f"]
    payloads += [
        valid_message[:5] + length + valid_message[6:]
        for length in [*lengths, b"\xff" * 12]
    ]
    for _ in range(250):
        fields = {
            "id": f"p{rng.randint(0, 90)}",
            "title": _random_text(rng) or "",
            "selftext": _random_text(rng) or "None",
        }
        fields |= {
            "score": rng.choice(numbers),
            "num_comments": rng.choice(numbers),
            "url": "\0" * rng.choice([0, 9000]),
        }
        fields |= {
            "created_utc": rng.choice(timestamps),
            "permalink": rng.choice(permalinks),
        }
        payloads += [
            encode_post(rng.choice([1, 9, 5, 2**32 - 1]), **fields)
            for _ in range(rng.choice([1, 1, 2]))
        ]
    rng.shuffle(payloads)
    days = [
        "2024-02-29",
        "2024-06-30",
        "2024-07-01",
        "2024-10-01",
        "2024-12-31",
        "2025-01-01",
    ]
    rows, offsets = [], dict.fromkeys(range(5), 0)
    for index, payload in enumerate(payloads):
        partition = rng.randrange(5)
        offsets[partition] += rng.choices([1, 2, 2**33], [50, 10, 1])[0]
        day = days[
            (
                0
                if partition == 4
                else max(
                    0, index * len(days) // len(payloads) - rng.choice([0, 0, 0, 2])
                )
            )
        ]
        metadata = {
            "msg_partition": partition,
            "msg_offset": offsets[partition],
            "msg_time": at(day),
        }
        key = (
            None
            if partition == 3
            else rng.choice([None, b"", b"bot", b"bot", b"\xff", b"\xfe"])
        )
        rows.append(metadata | {"msg_key": key, "msg_value": payload})
    return rows


def _schema_versions() -> list[dict]:
    versions = [
        ("post_log-value", 1, 1),
        ("post_log-value", 2, 9),
        ("post_log-value", 9, 1),
        ("post_log-value", 10, 9),
    ]
    versions += [("POST_LOG-value", 11, 5), ("other", 1, 2**32 - 1)]
    return [
        {
            "subject": subject,
            "version": version,
            "schema_id": schema_id,
            "schema_text": f"v{version}",
        }
        for subject, version, schema_id in versions
    ]


def _listed_symbols(rng: Random) -> list[dict]:
    names = [
        None,
        "",
        " ",
        'a "b", c',
        "back\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "#1",
        "null",
        "Zeta",
        "éta",
    ]
    dates = [None, "", "null", "2020-02-29", "2021-02-29"]
    dates += ["2020-1-2", " 2020-01-02", "2020-01-02\n", "1582-10-10", "0000-01-01"]
    return [
        {
            "symbol": symbol,
            "name": rng.choice(names),
            "exchange": rng.choice([None, ""]),
            "asset_type": rng.choice([None, "Stock", "ETF", "etf"]),
            "ipo_date": rng.choice(dates),
            "delisting_date": rng.choice(dates),
            "status": rng.choice([None, "Active", "Delisted"]),
        }
        for symbol in [*COMMON_SYMBOLS, *RARE_SYMBOLS, *UNMATCHABLE_SYMBOLS, "symbol"]
        * 3
        + CHAIN_SYMBOLS
        + WATCHLIST_SYMBOLS
    ] * 2


def _price_bars(rng: Random) -> list[dict]:
    calendar_days = [date(2024, 1, 1) + timedelta(offset) for offset in range(456)]
    dates_by_ticker = {
        symbol: [
            day
            for day in calendar_days
            if rng.random() < (0.9 if day.weekday() < 5 else 0.1)
        ]
        for symbol in COMMON_SYMBOLS
    }
    dates_by_ticker["QV"] = [day for day in dates_by_ticker["QV"] if day.month != 9]
    dates_by_ticker["ZORQ"] = sorted({*dates_by_ticker["ZORQ"], date(2025, 3, 31)})
    dates_by_ticker |= {
        "zq": generate_weekdays(date(2025, 1, 1), 33),
        "É": generate_weekdays(date(2024, 12, 2), 34),
        "[X]": [date(2024, 11, 30)],
    }
    dates_by_ticker |= {
        "FLAT": generate_weekdays(date(2024, 9, 2), 120),
        "ENDED": generate_weekdays(date(2023, 1, 2), 60),
        "^{}": [date(2024, 9, 23)],
    }
    rows = []
    for ticker, days in dates_by_ticker.items():
        price = 20.1
        for day in days:
            price *= 1 if ticker == "FLAT" else math.exp(rng.gauss(0, 0.03))
            for hours in rng.sample([12, 23, 2000], rng.choice([1, 1, 2])):
                ohlcv = {
                    "open": price * 0.99,
                    "high": price * 1.02,
                    "low": price * 0.98,
                    "close": price,
                    "volume": 1e6,
                }
                if ticker in COMMON_SYMBOLS and rng.random() < 0.1:
                    ohlcv[rng.choice(list(ohlcv))] = rng.choice(
                        [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
                    )
                fetched_at = at(day.isoformat()) + timedelta(hours=hours)
                rows += [
                    {"ticker": ticker, "date": day, "fetched_at": fetched_at, **ohlcv}
                ] * rng.choice([1, 1, 1, 2])
    pre_split_bars = {
        row["date"]: row for row in rows if row["ticker"] == "ENDED"
    }.values()
    rows += [
        row | {"close": row["close"] / 3, "fetched_at": at("2024-12-01")}
        for row in pre_split_bars
    ]
    return rows + [
        {"ticker": "LONGSYMBOL", "date": day, "fetched_at": at("2024-12-01")}
        for day in calendar_days[300:400:9]
    ]


def _ticker_profiles(rng: Random) -> list[dict]:
    amounts = [
        "1.0005",
        "-2.6745",
        "2.675",
        "-0.4",
        "-0.0004",
        "999.996",
        "1234567.9",
        "-3000000000",
        "1.5e3",
        "0",
    ]
    non_numeric = ["null", "true", "false", '"Infinity"', '"-Infinity"', '"12"', '""']
    texts = ['"Ore"', '"Ore"', '"ore"', '"Unknown"', '"a \\"b\\" \\u00e9"', "null", "5"]
    epochs = [
        "1700000000",
        "1700000000.0",
        "1.7e9",
        "-1",
        "1700000000.5",
        "253402300800",
        "-62135596800",
        *non_numeric,
    ]
    field_choices = dict.fromkeys(
        ["marketCap", "totalAssets", "trailingPE", "dividendYield", "beta"],
        amounts + non_numeric,
    )
    field_choices |= dict.fromkeys(
        ["sector", "shortName", "industry", "category", "longBusinessSummary"], texts
    )
    field_choices |= dict.fromkeys(
        ["Beta", "Symbol", "symbol", "a.b", "it's `x`", "${y}", "", "_commit"],
        ["1", "2"],
    )
    field_choices |= {
        "exDividendDate": epochs,
        "52WeekChange": ["0.5", "null"],
        "WeekChange52": ["7"],
        "unset": ["null"],
    }
    field_choices |= {
        "edge": ["2147483647", "-2147483648"],
        "beyond": ["2147483648", "1e40"],
    }
    equity_prefix = '{"quoteType": "EQUITY"'
    responses = [None, "", "Too many requests", "[]", "null", "5", '"text"', "{}"]
    responses += [
        equity_prefix,
        equity_prefix + "} x",
        equity_prefix + "}]",
        equity_prefix + ",}",
    ]
    responses += [
        equity_prefix + "}, {}",
        equity_prefix + '} {"a": 1}',
        equity_prefix + ', "a": NaN}',
    ]
    responses += [equity_prefix + ', "a": 1, "a": 1}', f" \n{equity_prefix}}}\t"]
    responses += [
        equity_prefix + ', "fax": [{"a": 1, "a": 2}]}',
        equity_prefix + ', "a": []}',
        equity_prefix + ', "phone": {}}',
        f"[{equity_prefix}}}]",
    ]
    responses += [
        json.dumps({"quoteType": quote_type})
        for quote_type in ("equity", "ETF ", None, 1, ["ETF"], {"a": 1})
    ]
    for _ in range(150):
        quote_type = rng.choice(["EQUITY", "EQUITY", "ETF"])
        fields = {
            key: rng.choice(values)
            for key, values in field_choices.items()
            if rng.random() < 0.5
        }
        fields |= {
            "quoteType": f'"{quote_type}"',
            rng.choice(["fax", "phone"]): rng.choice(['"1"', '"1"', '[{"a": 1}]']),
        }
        responses.append(
            "{"
            + ", ".join(f"{json.dumps(key)}: {value}" for key, value in fields.items())
            + "}"
        )
    fetch_times = [
        "2024-02-29",
        "2024-03-10 12:00",
        "2024-04-29",
        "2024-11-30",
        "2024-12-01",
        "2025-02-28",
    ]
    symbols = 3 * COMMON_SYMBOLS + RARE_SYMBOLS[:-1] + CHAIN_SYMBOLS + ["UNMENTIONED"]
    rows = [
        {
            "fetch_id": index * 37 % 211 - 5,
            "symbol": rng.choice(symbols),
            "fetched_at": at(rng.choice(fetch_times)),
            "info": info,
        }
        for index, info in enumerate(responses)
    ]
    rows.append(
        {
            "fetch_id": 2**40,
            "symbol": "QV",
            "fetched_at": at("2025-01-01"),
            "info": equity_prefix + ', "late": 1}',
        }
    )
    return rows + rows[::5]


def _fact_labels() -> list[dict]:
    fields = [
        "marketCap",
        "totalAssets",
        "beta",
        "exDividendDate",
        "sector",
        "sharesShort",
        "absent",
    ]
    return [
        {"kind": kind, "ordinal": index // 2, "field": field, "label": field.title()}
        for kind in ("stock", "etf", "bond")
        for index, field in enumerate(fields)
    ]


def _labeled_sentences(rng: Random) -> list[dict]:
    labels = ["positive", "positive", "neutral", "Negative", "unsure", None]
    return [
        {
            "sentence_id": index,
            "sentence": _random_text(rng),
            "label": rng.choice(labels),
            "held_out": index % 4 == 0,
        }
        for index in range(80)
    ]
