"""Read candidates from CSV and JSON exports, and write CSV audiences and JSON Lines payloads.

Readers first build a DataFrame of raw lines or entries with their ``file_name`` and ``record_id``. This lets files and
tables of raw text share the same parsing logic, and preserves the original text of rejected candidates.
"""

from __future__ import annotations

import re
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_csv,
    to_json,
    trim,
    when,
)

from billherald.functions.parsing import (
    with_column_computed_once,
    extract_json,
    parse_as,
    with_json,
)
from billherald.functions.text import empty_to_null
from billherald.operators.candidates import (
    extract_detail_entries,
    summarize_records,
    cast_details,
)
from billherald.operators.skew import lookup, ensure_min_parallelism, top_k
from billherald.session import materialize, temporary_settings
from billherald.settings import PENDING_CREDITS, PROMOTION_EXPIRY
from billherald.sources import json_arrays
from billherald.sources.schemas import CandidateLayout, to_ddl, string_record_type

CREDIT_FILE_PREFIX = "credits_"

# Quotes inside quoted fields are escaped by doubling; whitespace and backslashes are treated literally.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"

JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS Z",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_COMPRESSED_FILE_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

EMPTY = "EMPTY"
PARSED = "PARSED"
REPAIRED = "REPAIRED"
UNREADABLE = "UNREADABLE"


def campaign_from_file_name() -> Column:
    """Derive the campaign ID from an export's file name."""
    is_credits = substring_index("file_name", "/", -1).startswith(CREDIT_FILE_PREFIX)
    return when(is_credits, PENDING_CREDITS).otherwise(PROMOTION_EXPIRY)


def filter_exports(
    exports: DataFrame, layout: CandidateLayout, extension: str = ".csv"
) -> DataFrame:
    """Filter export rows by campaign and file extension."""
    is_credits = col("file_name").startswith(CREDIT_FILE_PREFIX)
    matches_campaign = (
        is_credits if layout.campaign_id == PENDING_CREDITS else ~is_credits
    )
    return exports.filter(col("file_name").endswith(extension) & matches_campaign)


def _relative_file_name(df: DataFrame) -> Column:
    """Return each row's file path relative to the common parent directory, to distinguish files with the same name."""
    common_depth = len(
        commonprefix([re.split("/+", path)[:-1] for path in df.inputFiles()])
    )
    relative_dir = regexp_extract(
        "_metadata.file_path", rf"\A(?:[^/]*+/++){{{common_depth}}}(.*/)?", 1
    )
    return concat(relative_dir, "_metadata.file_name")


def _with_file_position(df: DataFrame, text: Column | str) -> DataFrame:
    """Return each row's file name, raw text and ``record_id`` (the split offset, then row order within the task)."""
    record_id = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    numbered = df.withColumns(
        {"file_name": _relative_file_name(df), "record_id": record_id, "raw_text": text}
    )
    return numbered.select("file_name", "record_id", "raw_text")


def _validate_headers_match(lines: DataFrame) -> None:
    header = lower(
        regexp_replace(min_by("raw_text", "record_id"), r'[\x{FEFF}"]', "")
    ).alias("header")
    file_headers = lines.filter(trim("raw_text") != "").groupBy("file_name").agg(header)
    min_max = file_headers.agg(
        F.min(struct("header", "file_name")), F.max(struct("header", "file_name"))
    ).first()
    if min_max[0] and min_max[0].header != min_max[1].header:
        raise ValueError(
            f"{min_max[0].file_name} and {min_max[1].file_name} have different headers; read them apart"
        )


def read_csv_lines(
    spark: SparkSession, path: str, layout: CandidateLayout, multiline: bool = False
) -> DataFrame:
    """Read raw records from CSV exports. Raises if the path is missing or the files have different headers.

    Columns are matched by name, ignoring case and order; missing columns are empty and unknown ones are ignored.
    With ``multiline``, quoted fields may contain line breaks, but each file is read by a single task.
    """
    lines = _with_file_position(spark.read.text(path), col("value"))
    _validate_headers_match(lines)
    records = spark.read.options(**CSV_OPTIONS).csv(
        path, header=True, enforceSchema=False, multiLine=multiline
    )
    header = {name.lower(): name for name in records.columns}
    if list(header) == layout.columns and not multiline:
        return lines
    if header and "ban" not in header:
        raise ValueError(f"The files at {path} have no header with a BAN column")
    aligned_columns = (
        col(header[name]) if name in header else lit("") for name in layout.columns
    )
    return _with_file_position(records, to_csv(struct(*aligned_columns), CSV_OPTIONS))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files into the format returned by :func:`split_json_files`. Raises if the path is missing.

    Large files are read in parallel by byte range, so only a single candidate has to fit in memory.
    """
    raw_df = spark.read.text(path, lineSep=json_arrays.SEPARATOR)
    # File names are already unique here, so file_id is reused to carry the file size.
    lines = raw_df.select(
        _relative_file_name(raw_df).alias("file_name"),
        col("_metadata.file_size").alias("file_id"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").cast("binary").alias("text"),
        expr("_metadata.file_block_length < _metadata.file_size AS is_split"),
    )
    # Both passes must see the same byte ranges, even if executors are added or removed in between.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
        parts = json_arrays.cut_ranges(
            lines, json_arrays.compute_range_start_states(lines.filter("is_split"))
        )
        # The text source silently drops a byte order mark and a trailing separator, both of which are invalid JSON.
        is_complete = (col("bytes") == col("file_id")) | col("file_name").rlike(
            _COMPRESSED_FILE_PATTERN
        )
        return _parse_and_validate_entries(parts, is_complete)


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers. Headers are matched case-insensitively, with or without a byte order mark."""
    return lines.filter(
        (col("raw_text") != "") & ~col("raw_text").rlike(r"(?i)\A\x{FEFF}?ban,")
    )


def limit_candidates(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` lines of each file, or all lines if ``limit`` is 0."""
    if limit < 0:
        raise ValueError("A row limit cannot be negative")
    return (
        top_k(lines, ["file_name"], ["record_id"], limit, "row_nbr") if limit else lines
    )


def parse_details(df: DataFrame, text: Column) -> DataFrame:
    """Parse JSON text into ``details`` and record the parse status in ``details_state``.

    Some exports double-escape their quotes, so invalid JSON is parsed again after unescaping them.
    """
    original = col("as_written")
    repaired = col("repaired")
    state = (
        when(empty_to_null(text).isNull(), EMPTY)
        .when(original.isNotNull(), PARSED)
        .when(repaired.isNotNull(), REPAIRED)
        .otherwise(UNREADABLE)
    )
    return (
        df.transform(with_json, "as_written", text)
        .transform(
            with_json,
            "repaired",
            when(original.isNull(), replace(text, lit('""'), lit('"'))),
        )
        .withColumns({"details": coalesce(original, repaired), "details_state": state})
        .drop("as_written", "repaired")
    )


def _with_candidate_summary(
    df: DataFrame,
    layout: CandidateLayout,
    json_column: str,
    key: str | None,
    is_readable: Column,
) -> DataFrame:
    summarized = summarize_records(
        df, when(is_readable, extract_detail_entries(json_column, key))
    )
    return summarized.withColumn(
        "details", extract_detail_entries(json_column, key, layout.all_detail_fields)
    )


def parse_csv_lines(
    lines: DataFrame, layout: CandidateLayout, limit: int = 0
) -> DataFrame:
    """Parse each data line into a ``record`` of strings, ``details``, a ``candidate`` summary and ``problem``."""
    text = col("raw_text")
    record = when(
        text.rlike(CSV_RECORD_PATTERN),
        from_csv(text, string_record_type(layout.columns), CSV_OPTIONS),
    )
    data_lines = limit_candidates(filter_data_lines(lines), limit)
    records = with_column_computed_once(
        data_lines if limit else ensure_min_parallelism(data_lines), "record", record
    )
    parsed = parse_details(records, col("record")[layout.details_field.upper()])
    return _with_candidate_summary(
        parsed, layout, "details", None, col("details_state") != UNREADABLE
    )


def split_json_files(files: DataFrame) -> DataFrame:
    """Split JSON arrays into one row per candidate, with its JSON text in ``entry`` and a per-file ``readable`` flag.

    ``files`` has one row per file. In the result, ``ids`` holds the candidate's BAN and account ID, and ``record_id``
    its array index. A file that is an empty array, or not a complete array of objects, gives one row with a null entry.
    """
    file_contents = ensure_min_parallelism(files).selectExpr(
        "file_name", "record_id AS file_id", "0L AS offset", "binary(raw_text) AS text"
    )
    return _parse_and_validate_entries(
        json_arrays.cut_ranges(file_contents, {}), lit(True)
    )


def _parse_and_validate_entries(parts: DataFrame, is_complete: Column) -> DataFrame:
    """Parse each entry separately, and mark a file readable if all its entries are valid and ``is_complete`` holds.

    ``is_complete`` may reference the file's total ``bytes``.
    """

    def with_ids(df: DataFrame) -> DataFrame:
        parsed = with_json(df, "document", col("text").cast("string"))
        return parsed.withColumn(
            "ids", extract_json("document", string_record_type(["ban", "acct_id"]))
        ).drop("document")

    file_keys = list(json_arrays.FILE_KEY_COLUMNS)
    parsed_parts = materialize(with_ids(parts), "json-parts")
    numbered_parts = json_arrays.number_parts(parsed_parts)
    merged_entries = materialize(
        with_ids(json_arrays.merge_partial_entries(numbered_parts)), "json-joints"
    )

    # Count one extra byte for each comma between the parts of a range.
    byte_count = (length("text") + (col("part") > 0).cast("int")).alias("bytes")
    is_empty_array = (col("last_place") == 0) & json_arrays.trim_json_whitespace(
        "text"
    ).eqNullSafe("")
    checks = parsed_parts.select(
        *file_keys, byte_count, (col("open") | isnotnull("ids")).alias("sound")
    ).union(
        merged_entries.select(*file_keys, lit(0), is_empty_array | isnotnull("ids"))
    )
    totals = checks.groupBy(*file_keys).agg(
        F.sum("bytes").alias("bytes"), bool_and("sound").alias("sound")
    )
    file_validity = materialize(
        totals.select(*file_keys, (col("sound") & is_complete).alias("readable")),
        "json-files",
    )

    interior_entries = (
        numbered_parts.filter("NOT open")
        .withColumn("text", col("text").cast("string"))
        .select(*merged_entries.columns)
    )
    validated = lookup(
        interior_entries.union(merged_entries), file_validity, file_keys, "inner"
    ).filter("readable OR place = 0")
    entry_columns = {
        "record_id": col("place"),
        "entry": json_arrays.trim_json_whitespace("text"),
        "ids": col("ids"),
    }
    is_candidate = col("readable") & isnotnull("ids")
    return validated.select(
        "file_name",
        "readable",
        *(
            when(is_candidate, value).alias(name)
            for name, value in entry_columns.items()
        ),
    )


def parse_json_entries(entries: DataFrame, layout: CandidateLayout) -> DataFrame:
    """Parse the output of :func:`split_json_files`. This is the JSON counterpart of :func:`parse_csv_lines`.

    An unreadable file produces one invalid row with a null ``record_id`` and ``raw_text``.
    """
    raw_entries = entries.filter("entry IS NOT NULL OR NOT readable").withColumnRenamed(
        "entry", "raw_text"
    )
    record = extract_json(
        "document", string_record_type([*layout.fields, "current_promo_count"])
    )
    records = with_column_computed_once(
        with_json(raw_entries, "document", "raw_text"), "record", record
    )
    parsed = _with_candidate_summary(
        records, layout, "document", layout.details_field.upper(), col("readable")
    )
    return parsed.drop("readable", "ids", "document")


def cast_candidates(parsed: DataFrame, layout: CandidateLayout) -> DataFrame:
    """Cast ``record`` and ``details`` to the layout's typed columns. Unparseable values become null."""
    record = col("record")
    fields = layout.all_detail_fields
    columns = {
        name: parse_as(record[name.upper()], data_type)
        for name, data_type in layout.fields.items()
    }
    columns[layout.details_field] = cast_details(col("details"), fields)
    return parsed.withColumns(columns).drop("record", "details")


def read_candidates_csv(
    spark: SparkSession, path: str, layout: CandidateLayout, multiline: bool = False
) -> DataFrame:
    """Read CSV exports as typed candidates with nested details; ``problem`` is set on invalid rows."""
    return cast_candidates(
        parse_csv_lines(read_csv_lines(spark, path, layout, multiline), layout), layout
    )


def read_candidates_json(
    spark: SparkSession, path: str, layout: CandidateLayout
) -> DataFrame:
    """Read JSON exports as typed candidates with nested details; ``problem`` is set on invalid rows."""
    return cast_candidates(
        parse_json_entries(read_json_files(spark, path), layout), layout
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected CSV lines or JSON candidates with their raw text and rejection reason."""
    return parsed.filter("problem IS NOT NULL").selectExpr(
        "file_name", "record_id", "raw_text", "problem AS reason"
    )


def _get_export_columns(
    candidates: DataFrame, layout: CandidateLayout | None
) -> dict[str, Column]:
    """Return the candidate columns keyed by the uppercase names used in files and work items."""
    columns = {name.upper(): col(name) for name in candidates.columns}
    if layout:
        details_ddl = to_ddl(
            {
                name.upper(): data_type
                for name, data_type in layout.detail_fields.items()
            }
        )
        columns[layout.details_field.upper()] = col(layout.details_field).cast(
            f"array<struct<{details_ddl}>>"
        )
    return columns


def candidate_to_json(candidates: DataFrame, layout: CandidateLayout | None) -> Column:
    """Serialize each row of ``candidates`` to the JSON object stored in a work item."""
    fields = (
        value.alias(name)
        for name, value in _get_export_columns(candidates, layout).items()
    )
    return to_json(struct(*fields), JSON_OPTIONS)


def sort_audience(candidates: DataFrame) -> DataFrame:
    """Sort candidates globally by BAN, so the order holds both across and within output files."""
    return candidates.orderBy(col("ban").asc_nulls_last())


def write_candidates_csv(
    candidates: DataFrame, layout: CandidateLayout, path: str
) -> None:
    """Write candidates as CSV to a new directory, sorted by BAN, with an uppercase header and details as JSON."""
    sorted_df = sort_audience(candidates.select(*layout.columns))
    columns = _get_export_columns(sorted_df, layout)
    details_column = layout.details_field.upper()
    columns[details_column] = to_json(columns[details_column], JSON_OPTIONS)
    export_df = sorted_df.select(
        *(value.alias(name) for name, value in columns.items())
    )
    export_df.write.options(**CSV_OPTIONS).csv(path, header=True)


def write_payloads_jsonl(messages: DataFrame, path: str) -> None:
    """Write only the ``payload`` column to a new directory as JSON Lines."""
    messages.select("payload").write.text(path)
