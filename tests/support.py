"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billherald.queries.statements import statement
from billherald.sources.schemas import TABLES, to_ddl


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. `schema` is an input table name or a DDL string. Missing values are null."""
    spark_schema = StructType.fromDDL(
        to_ddl(TABLES[schema]) if schema in TABLES else schema
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_file(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a single-column function to the values and return the results in input order."""
    df = make_df(
        spark,
        f"place int, value {data_type}",
        [dict(place=i, value=v) for i, v in enumerate(values)],
    )
    return [
        row["result"]
        for row in collect_records(
            df.orderBy("place").select(expression(df.value).alias("result"))
        )
    ]


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def frozen(value):
    if isinstance(value, dict):
        return tuple((key, frozen(item)) for key, item in value.items())
    return tuple(map(frozen, value)) if isinstance(value, list) else value


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring order but counting duplicates."""
    actual_counts = Counter(map(frozen, actual))
    expected_counts = Counter(map(frozen, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_matches_reference_sql(df, query_name, data_dir):
    """Assert that a DataFrame matches the named SQL query run on the same tables, and return its row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(statement(query_name)).to_arrow_table()
    assert actual.column_names == expected.column_names
    flat_types = [
        [field.type for field in table.schema if not field.type.num_fields]
        for table in (actual, expected)
    ]
    assert flat_types[0] == flat_types[1]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_rows_read(spark, action):
    """Run an action and return the total number of input records its tasks read."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the number of records written by each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "ShuffleExchangeExec":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        stack += (
            [node.plan()]
            if node_type.endswith("QueryStageExec")
            else map(children.apply, range(children.size()))
        )
    return counts
