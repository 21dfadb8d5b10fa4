"""Small test corpora. All words, people and numbers are synthetic."""

import random
import re
from itertools import accumulate, product
from pathlib import Path

import duckdb

from tests.support import assert_same_rows, make_df, collect_records

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi".split()
LEXICON = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(LEXICON) + 1)))

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "score",
    "text_hash",
    "keep",
    "key",
    "node",
    "document",
    "copy",
    "spans",
    "tree",
    "token_ids",
    "a.b",
)
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(
    f"`{name}` string" for name in COLLIDING_COLUMNS
)


def generate_words(seed, num_words):
    """Sample ``num_words`` words from a Zipf distribution that favors shorter words."""
    return random.Random(seed).choices(
        LEXICON, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


# Covers null, empty, blank, short, very long and unusual Unicode texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "Twice the same row"),
    (9005, "Twice the same row"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "No id at all"),
    (None, None),
    (9007, "ÉCOLE école ΟΔΟΣ İ no break \x1c \x00 日本語 😀 é"),
    (9008, " ".join(generate_words("long", 60_000))),
    (-(2**63), "x" * 50_000),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, adding the ``COLLIDING_COLUMNS``."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "untouched")
    records = [
        {"lang": "en", **extra_columns, **dict(zip(("doc_id", "text", "lang"), row))}
        for row in rows
    ]
    return make_df(spark, SCHEMA, records).repartition(partitions)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def assert_documents_equal(spark, df, expected):
    """Assert that ``df`` contains exactly the expected documents, with all columns preserved."""
    assert_same_rows(
        collect_records(df), collect_records(make_documents_df(spark, expected))
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches a DuckDB query on the query's columns, rounding floats to four decimal places."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "conversations"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    expected = connection.sql(sql).to_arrow_table()
    actual = df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual) > 0
    rounded = (
        [
            {
                name: round(value, 4) if isinstance(value, float) else value
                for name, value in row.items()
            }
            for row in table
        ]
        for table in (actual.to_pylist(), expected.to_pylist())
    )
    assert_same_rows(*rounded)
