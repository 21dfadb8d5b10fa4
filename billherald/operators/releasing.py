"""Rate-limit each account to one released item per window, tracking its last release in Spark's state store.

Only an account's *candidates* matter: items with a later enqueue time than every item ahead of them. Any other item
is blocked whether the earlier item is blocked or released. Items from one run share a timestamp, so there are usually
very few candidates.

If there are too many, the first ones are kept and the rest are collapsed into one *placeholder* with their lowest
sequence number and latest enqueue time. A release that blocks the placeholder blocks them all. Otherwise the account
is a hot key, too large for one task: the placeholder stays in its state and signals that the caller must process the
account from that point on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RELEASE_CANDIDATES = 256

_FIELDS = ("message_seq", "queued", "until")
_SEQ, _QUEUED, _UNTIL = range(len(_FIELDS))
_RELEASE_SCHEMA = ", ".join(f"{name} bigint" for name in _FIELDS)
_PACKED_SCHEMA = pa.schema({"account": pa.string(), "contenders": pa.binary()})
# Sentinel ``until`` value for a placeholder. It blocks every later item.
_MAX_TIMESTAMP = (1 << 63) - 1


def stream_releases(
    items: DataFrame, max_contenders: int = MAX_RELEASE_CANDIDATES
) -> DataFrame:
    """Emit the ``turn`` values released in each micro-batch, plus the previous release of each account in it.

    An account's last ``turn`` may be a placeholder. Its items from that ``message_seq`` onward are then left
    unresolved, in this batch and all later ones.
    """
    by_account = pack_release_candidates(items, max_contenders).groupBy("account")
    releases = by_account.applyInPandasWithState(
        lambda key, pdf_iter, state: _update_release_state(
            key, pdf_iter, state, max_contenders
        ),
        f"account string, {_RELEASE_SCHEMA}",
        _RELEASE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return releases.selectExpr("struct(*) AS turn")


def is_placeholder() -> Column:
    """Return whether a ``turn`` from :func:`stream_releases` is a placeholder rather than a release."""
    return col("turn.until") == _MAX_TIMESTAMP


def pack_release_candidates(items: DataFrame, max_contenders: int) -> DataFrame:
    """Pre-aggregate before the shuffle, so each task emits roughly one bounded-size row per account."""
    return items.select("turn.*").mapInArrow(
        partial(_pack_batches, limit=max_contenders),
        "account string, contenders binary",
    )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Emit candidates per batch, buffering accounts with over ``limit`` items in a batch until the task ends."""
    hot_accounts: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        small_accounts = {}
        for account, items in _group_by_account(batch):
            if account in hot_accounts or len(items) > limit:
                hot_accounts[account] = _select_release_candidates(
                    np.vstack([hot_accounts.get(account, items[:0]), items]), limit
                )
            else:
                small_accounts[account] = _select_release_candidates(items, limit)
        yield _to_record_batch(small_accounts)
    yield _to_record_batch(hot_accounts)


def _group_by_account(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    accounts = batch["account"].dictionary_encode()
    account_indices = accounts.indices.to_numpy()
    items = np.column_stack(batch.drop_columns("account").columns)[
        np.argsort(account_indices)
    ]
    return zip(
        accounts.dictionary.to_pylist(),
        np.split(items, np.cumsum(np.bincount(account_indices))[:-1]),
    )


def _to_record_batch(candidates: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(candidates), [items.tobytes() for items in candidates.values()]],
        _PACKED_SCHEMA,
    )


def _select_release_candidates(items: np.ndarray, limit: int) -> np.ndarray:
    """Return the first ``limit`` candidates in queue order, plus a placeholder for any overflow.

    Placeholders in the input are treated like regular items.
    """
    sorted_items = items[np.argsort(items[:, _SEQ])]
    running_max_ts = np.maximum.accumulate(sorted_items[:, _QUEUED])
    candidates = sorted_items[np.append(True, running_max_ts[1:] > running_max_ts[:-1])]
    if len(candidates) <= limit:
        return candidates
    return np.vstack(
        [
            candidates[:limit],
            [candidates[limit, _SEQ], running_max_ts[-1], _MAX_TIMESTAMP],
        ]
    )


def _update_release_state(
    key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    """Emit an account's releases and update its state.

    Candidate enqueue times are strictly increasing, so each next release is found by binary search.
    """
    candidates = np.empty(0, np.int64)
    for pdf in pdf_iter:
        packed = b"".join([candidates.tobytes(), *pdf["contenders"]])
        candidates = _select_release_candidates(
            np.frombuffer(packed, np.int64).reshape(-1, len(_FIELDS)), limit
        )
    releases = [state.get if state.exists else tuple(candidates[0].tolist())]
    while (
        next_index := np.searchsorted(
            candidates[:, _QUEUED], releases[-1][_UNTIL], "right"
        )
    ) < len(candidates):
        releases.append(tuple(candidates[next_index].tolist()))
    if len(releases) > 1 or not state.exists:
        state.update(releases[-1])
    yield pd.DataFrame(
        [(*key, *release) for release in releases], columns=["account", *_FIELDS]
    )
