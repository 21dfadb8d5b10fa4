"""Tests that JSON parsing is independent of byte-range split boundaries. Many inputs are deliberately malformed."""

import gzip
import json
import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from billherald.sources import json_arrays
from billherald.sources.exports import read_json_files, split_json_files
from tests.support import make_df, session_settings

EDGE_CASE_TEXTS = [
    "",
    "{",
    "}",
    '"},{"',
    "[{",
    "\\",
    '\\"{',
    "\\\\{,",
    "é😀,{",
    "]",
    "a" * 90,
]
FIXED_FILES = [
    " [ ]\n",
    " ",
    "\ufeff[{}]",
    *"[{}]{ [{},] [,{}] [{}],[{}] [{}{}] [{},2] {} { [[]]".split(),
]


def generate_json_files():
    rng = random.Random(7)

    def make_value(depth):
        if depth > 2 or rng.random() < 0.5:
            return rng.choice([*EDGE_CASE_TEXTS, 1.5, None])
        return rng.choice(
            [
                make_record(depth + 1),
                [make_value(depth + 1) for _ in range(rng.randrange(3))],
            ]
        )

    def make_record(depth=0):
        return {
            rng.choice(EDGE_CASE_TEXTS): make_value(depth)
            for _ in range(rng.randrange(4))
        }

    valid = [
        json.dumps(
            [make_record() for _ in range(rng.randrange(9))],
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        for _ in range(20)
    ]
    offsets = [rng.randrange(len(text)) for text in valid]
    corrupted = [
        text[:offset] + rng.choice('",{}]\\') + text[offset + 1 :]
        for text, offset in zip(valid, offsets)
    ]
    return {
        f"{index}.json": text
        for index, text in enumerate([*valid, *corrupted, *FIXED_FILES])
    }


def reference_parse(text):
    try:
        entries = json.loads(text)
    except ValueError:
        return None
    return (
        entries
        if isinstance(entries, list)
        and all(isinstance(entry, dict) for entry in entries)
        else None
    )


def entries_by_file(df):
    files = defaultdict(list)
    for row in df.orderBy("record_id").collect():
        assert row.record_id == (len(files[row.file_name]) if row.entry else None)
        if row.entry:
            files[row.file_name].append(json.loads(row.entry))
        else:
            files[row.file_name] = [] if row.readable else None
    return files


@pytest.mark.parametrize("range_bytes", [149, 1 << 20])
def test_read_json_files_matches_reference_parser(spark, tmp_path, range_bytes):
    files = generate_json_files()
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    files["packed.json.gz"] = files["1.json"]
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(files["1.json"].encode()))
    settings = {
        "spark.sql.files.maxPartitionBytes": range_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with session_settings(spark, settings):
        entries = read_json_files(spark, str(tmp_path))
    assert entries_by_file(entries) == {
        name: reference_parse(text) for name, text in files.items()
    }


def test_split_json_files_matches_reference_parser(spark):
    files = generate_json_files()
    rows = [
        dict(record_id=index, file_name=name, raw_text=files[name])
        for index, name in enumerate(files)
    ]
    entries = split_json_files(make_df(spark, "candidate_exports", rows))
    assert entries_by_file(entries) == {
        name: reference_parse(text) for name, text in files.items()
    }


def test_large_file_is_split_across_tasks(spark, tmp_path):
    candidates = [
        {"BAN": str(number), "CREDIT_DETAILS": [{"NOTE": '"},{' * 50}] * 3}
        for number in range(10_000)
    ]
    (tmp_path / "large.json").write_text(json.dumps(candidates))
    patcher = patch.object(json_arrays, "cut_ranges", wraps=json_arrays.cut_ranges)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), patcher as cut_ranges_spy:
        entries = read_json_files(spark, str(tmp_path))
    _, start_states = cut_ranges_spy.call_args.args
    assert len(start_states) >= 8 and any(
        state.in_string for state in start_states.values()
    )
    assert entries_by_file(entries) == {"large.json": candidates}
