"""Work queue shared by all campaigns, backed by a table of encrypted items."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    transform,
    when,
)

from billherald.operators.work import (
    encrypt_work_items,
    filter_readable_items,
    decrypt_work_items,
)
from billherald.session import list_paths, resolve_hadoop_path
from billherald.sources.tables import FeedTable, LoadTable

ITEM_SCHEMA = (
    "message_seq bigint, enqueued_ts timestamp, published_by string, body binary"
)
RUN_SCHEMA = """
    run_id string, campaign_id string, status string, published_count bigint, error string,
    start_ts timestamp, end_ts timestamp
"""

# message_seq packs, from high to low bits, the publication ID, the partition ID (_TASK_BITS) and the row offset in the
# partition (_PLACE_BITS). monotonically_increasing_id uses 33 bits for the offset, leaving too few for publication IDs.
_TASK_BITS = 17
_PLACE_BITS = 26
_SPARK_PLACE_BITS = 33


class WorkQueue:
    """Queue tables under one folder: ``items``, the log of gather ``runs``, and a ``quarantine`` for unreadable items."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: bytes,
        domain_keys: Mapping[str, bytes] | None = None,
    ):
        """Use ``key`` for all decryption, and for encryption unless the item's domain is in ``domain_keys``."""
        self.spark = spark
        self.items = FeedTable(spark, f"{folder}/items", ITEM_SCHEMA)
        self.runs = LoadTable(spark, f"{folder}/runs", RUN_SCHEMA)
        self.quarantine = LoadTable(spark, f"{folder}/quarantine", ITEM_SCHEMA)
        self._key = key
        self._domain_keys = domain_keys
        self._publications = f"{folder}/publications"
        self._reserving = threading.Lock()

    def publish_work(
        self, load_id: str, envelopes: DataFrame, now: datetime
    ) -> DataFrame:
        """Enqueue envelopes and return the stored rows. Only one process may publish at a time."""
        queue_columns = {
            "message_seq": _generate_message_seq(self._reserve_publication()),
            "enqueued_ts": lit(now),
        }
        return self.store(load_id, envelopes.withColumns(queue_columns))

    def store(self, load_id: str, items: DataFrame) -> DataFrame:
        """Encrypt and append items that already have ``message_seq`` and ``enqueued_ts``."""
        return self.items.append(
            load_id, encrypt_work_items(items, self._key, self._domain_keys)
        )

    def decrypt(self, encrypted: DataFrame) -> DataFrame:
        """Decrypt stored items into their envelope columns and add a ``readable`` flag."""
        return decrypt_work_items(encrypted, self._key)

    def set_aside(self, load_id: str, decrypted: DataFrame) -> None:
        """Copy unreadable items to the quarantine table."""
        self.quarantine.append(load_id, decrypted.filter("NOT readable"))
        self.quarantine.tidy_if_due()

    def readable(self) -> DataFrame:
        """Return all queued work items that pass authenticated decryption."""
        return filter_readable_items(self.decrypt(self.items.read()))

    def _reserve_publication(self) -> int:
        """Reserve the next publication ID with an empty marker file, without scanning items or waiting on other writes."""
        with self._reserving:
            reserved_ids = re.findall(
                r"/publications/number-(\d+)",
                list_paths(self.spark, f"{self._publications}/number-*"),
            )
            publication_id = max(map(int, reserved_ids), default=0) + 1
            marker_path, fs = resolve_hadoop_path(
                self.spark, f"{self._publications}/number-{publication_id}"
            )
            fs.create(marker_path, False).close()
            return publication_id


def _generate_message_seq(publication_id: int) -> Column:
    def pack_sequence(row_id: Column) -> Column:
        partition_id = shiftright(row_id, _SPARK_PLACE_BITS)
        offset = row_id % (1 << _SPARK_PLACE_BITS)
        in_range = (offset < 1 << _PLACE_BITS) & (partition_id < 1 << _TASK_BITS)
        overflow_error = raise_error(
            "A publication has too many tasks, or a task too many items"
        )
        return when(
            in_range,
            (partition_id + (publication_id << _TASK_BITS)) * (1 << _PLACE_BITS)
            + offset,
        ).otherwise(overflow_error)

    return transform(array(monotonically_increasing_id()), pack_sequence)[0]
