"""Maintenance jobs for a processor's store: small-file compaction and hash key rotation for the contact history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from billherald.operators.privacy import build_hash_mapping
from billherald.plans.ledger import ContactLedger
from billherald.plans.store import NotificationStore
from billherald.session import run_concurrently, materialize, scratch_scope
from billherald.sources.relational import RelationalHistory
from billherald.sources.tables import LoadTable

COMPACTION_REPORT_SCHEMA = """
    table string, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint,
    superseded array<string>
"""


def compact_store(store: NotificationStore) -> DataFrame:
    """Compact every table in the store and report its row and file counts before and after.

    Obsolete files written by this ``store`` instance are deleted, so re-read the tables afterwards. Those from earlier
    runs are retained but ignored: ``superseded`` lists their paths, which can be deleted once no reader uses them.
    """

    def count_rows_and_files(table: LoadTable) -> tuple[int, int]:
        return table.count(), len(table.read().inputFiles())

    def collect_table_stats() -> dict[str, tuple[int, int]]:
        tables = {
            name: table for name, table in store.tables.items() if table.has_loads()
        }
        return dict(
            zip(
                tables,
                run_concurrently(
                    store.spark,
                    *(
                        partial(count_rows_and_files, table)
                        for table in tables.values()
                    ),
                ),
            )
        )

    stats_before = collect_table_stats()
    store.compact()
    store.remove_superseded()
    report = [
        (
            name,
            *stats_before.get(name, (0, 0)),
            *stats_after,
            store.tables[name].superseded(),
        )
        for name, stats_after in collect_table_stats().items()
    ]
    return store.spark.createDataFrame(report, COMPACTION_REPORT_SCHEMA)


def rekey_history(
    history: ContactLedger | RelationalHistory,
    rotation_id: str,
    known_bans: DataFrame,
    old_key: bytes,
    new_key: bytes,
) -> DataFrame:
    """Rotate the history's hash key and return the ``row_count`` of each ``ban_hash`` that could not be rehashed.

    Hashes are one-way, so only accounts in the ``ban`` column of ``known_bans`` are rehashed. Their rows are tagged
    with ``rotation_id``. A rotation is idempotent: rerunning it after an interruption or with more accounts never
    rehashes a row twice. Until it first completes, the history is unchanged and still uses the old key.
    """
    if old_key == new_key:
        raise ValueError("The new key is the old one")
    with scratch_scope(history.spark):
        history.rehash(
            rotation_id,
            materialize(
                build_hash_mapping(known_bans, old_key, new_key), "hash-changes"
            ),
        )
    unmatched = history.rotations().filter(~col("rotation_id").eqNullSafe(rotation_id))
    return unmatched.groupBy("ban_hash").agg(count("*").alias("row_count"))
