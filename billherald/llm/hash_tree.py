"""CRUSH-style key placement in a weighted tree of regions, racks and shards (Weil, Brandt, Miller and Maltzahn, 2006).

Each level uses weighted rendezvous hashing: every child hashes the key with its own name to draw an exponential
arrival time, with its subtree's weight as the rate, and the earliest arrival is selected. Children are thus selected in
proportion to their weights. Because draws are independent, keys move only into or out of a subtree whose weight changes.

A shard can use less than its full weight. It then rejects a fraction of its keys, and its region retries them, adding
a new draw to the previous arrival time. Filling or draining such a shard changes no weights in the tree, so keys move
only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import xxhash

from billherald.llm.words import hash_columns

SHARDS_PER_RACK, RACKS_PER_REGION = 5, 4

_LEVELS = ("region", "rack", "number")
_WAITING, _ADMISSION = range(2)


class Shard(NamedTuple):
    """A placement target that receives keys in proportion to its ``weight`` times its ``in_use`` fraction."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    in_use: float = 1.0


class _Subtree(NamedTuple):
    salt: int
    weight: float
    children: list[_Subtree]
    first_shard: Shard


class HashTree:
    """A shard hierarchy. Key placement depends only on shard names and weights, not on input order."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = sorted(shards)
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs a number of its own")
        if not all(
            0 < shard.weight < np.inf and 0 <= shard.in_use <= 1
            for shard in self.shards
        ):
            raise ValueError(
                "A shard's weight is positive, and the share of it in use lies from 0 to 1"
            )
        if not any(shard.in_use for shard in self.shards):
            raise ValueError("At least one shard has to be in use")
        self._regions = _build_subtrees(self.shards, 1)

    @classmethod
    def of_equal_shards(
        cls,
        n_shards: int,
        shards_per_rack: int = SHARDS_PER_RACK,
        racks_per_region: int = RACKS_PER_REGION,
    ) -> HashTree:
        """Build a tree of equally weighted shards 0 to ``n_shards - 1``, filling racks in order.

        Adding a shard moves keys only to the new shard, because the last region is padded with inactive shards.
        """
        region_size = shards_per_rack * racks_per_region
        return cls(
            Shard(
                f"region-{index // region_size}",
                f"rack-{index // shards_per_rack}",
                index,
                1.0,
                index < n_shards,
            )
            for index in range(n_shards + -n_shards % region_size)
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number assigned to each 64-bit key."""
        retries = np.zeros((len(self._regions), len(keys)), np.int64)
        arrival_times = np.array(
            [_draw_exponential(region, keys, 0) for region in self._regions]
        )
        shard_ids = np.zeros(len(keys), np.int32)
        is_pending = np.ones(len(keys), bool)
        while (pending := np.flatnonzero(is_pending)).size:
            region_indices = arrival_times[:, pending].argmin(axis=0)
            for index in np.unique(region_indices):
                region, rows = self._regions[index], pending[region_indices == index]
                shard_ids[rows], is_pending[rows] = _route_keys(
                    region, keys[rows], retries[index, rows]
                )
                rejected = rows[is_pending[rows]]
                retries[index, rejected] += 1
                arrival_times[index, rejected] += _draw_exponential(
                    region, keys[rejected], retries[index, rejected]
                )
        return shard_ids


def _build_subtrees(shards: Sequence[Shard], level: int) -> list[_Subtree]:
    """Group sorted shards into subtrees at the given level, each salted with the hash of its path."""
    subtrees = []
    for path, group in groupby(shards, lambda shard: shard[:level]):
        members = list(group)
        children = _build_subtrees(members, level + 1) if level < len(_LEVELS) else []
        salt = xxhash.xxh3_64_intdigest("\0".join(map(str, path)).encode()) >> 1
        subtrees.append(
            _Subtree(salt, sum(shard.weight for shard in members), children, members[0])
        )
    return subtrees


def _route_keys(
    subtree: _Subtree, keys: np.ndarray, retries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's candidate shard number and whether that shard rejects the key."""
    if not subtree.children:
        shard = subtree.first_shard
        return (
            np.full(len(keys), shard.number),
            _draw_uniform(subtree, keys, retries, _ADMISSION) >= shard.in_use,
        )
    child_indices = np.argmin(
        [_draw_exponential(child, keys, retries) for child in subtree.children], axis=0
    )
    shard_ids = np.zeros(len(keys), np.int32)
    is_rejected = np.zeros(len(keys), bool)
    for index in np.unique(child_indices):
        mask = child_indices == index
        shard_ids[mask], is_rejected[mask] = _route_keys(
            subtree.children[index], keys[mask], retries[mask]
        )
    return shard_ids, is_rejected


def _draw_exponential(
    subtree: _Subtree, keys: np.ndarray, retries: np.ndarray | int
) -> np.ndarray:
    return -np.log1p(-_draw_uniform(subtree, keys, retries, _WAITING)) / subtree.weight


def _draw_uniform(
    subtree: _Subtree, keys: np.ndarray, retries: np.ndarray | int, stream_id: int
) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1)."""
    return (
        hash_columns([keys, subtree.salt, 2 * retries + stream_id], len(keys)).view(
            np.uint64
        )
        >> 11
    ) / 2**53
