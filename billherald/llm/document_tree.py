"""Branch-and-bound top-k search over a frequent-pattern tree of documents (Han, Pei and Yin, 2000).

A document's path lists its terms by descending corpus frequency, so documents with the same common terms share a
prefix. Non-branching paths are compressed into a single edge. Each node stores the maximum count of every term and the
minimum length norm in its subtree. Scores increase with term count and decrease with length norm, so scoring these
values gives an upper bound for the subtree. For a single document, the bound is its exact score.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from billherald.llm.batches import lengths_to_offsets

# For term frequency tf and length norm m, a term scores weight * (UNIT * tf // (COUNT_FACTOR * tf + NORM_FACTOR * m)).
UNIT = 1_000_000_000
COUNT_FACTOR = 1000
NORM_FACTOR = 12

_TERMS_PER_BATCH = 1 << 19


class QueryItems(NamedTuple):
    """A batch of queries. Consecutive ``offsets`` delimit each query's ``terms`` (at least one) and ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopDocuments:
    """The running top-k documents per query, best first. Ties go to the lower position; zero scores are excluded."""

    def __init__(self, n_items: int, length: int):
        self.scores = np.zeros((n_items, length), np.int64)
        self.places = np.full((n_items, length), -1)

    def admit(
        self, query_ids: np.ndarray, scores: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates whose score and position outrank their query's current k-th result."""
        thresholds = self.scores[query_ids, -1]
        return (scores > thresholds) | (
            (scores == thresholds) & (positions < self.places[query_ids, -1])
        )

    def add(
        self, query_ids: np.ndarray, scores: np.ndarray, positions: np.ndarray
    ) -> None:
        """Insert one document per query. ``query_ids`` must be distinct, and each document must pass :meth:`admit`."""
        self.scores[query_ids, -1], self.places[query_ids, -1] = scores, positions
        order = np.lexsort((self.places[query_ids], -self.scores[query_ids]))
        for table in (self.scores, self.places):
            table[query_ids] = table[query_ids[:, None], order]


class DocumentTree:
    """A frequent-pattern tree built from the document-term matrix ``counts``, with the most frequent terms first.

    Documents (leaves) are numbered first, followed by internal nodes for shared prefixes. The last node is the root.
    """

    def __init__(self, counts: np.ndarray, norms: np.ndarray, positions: np.ndarray):
        self.n_documents = len(counts)
        child_lists = _build_child_lists(counts)
        self.children = np.concatenate(child_lists)
        self.child_offsets = lengths_to_offsets(
            [0] * len(counts) + [len(children) for children in child_lists]
        )
        self.max_counts = np.pad(counts, ((0, len(child_lists)), (0, 0)))
        minima = np.pad(
            np.column_stack([norms, positions]), ((0, len(child_lists)), (0, 0))
        )
        for node, children in enumerate(child_lists, len(counts)):
            self.max_counts[node], minima[node] = self.max_counts[children].max(
                axis=0
            ), minima[children].min(axis=0)
        self.min_norms, self.min_places = minima.T

    def search(self, queries: QueryItems, top_k: TopDocuments) -> int:
        """Update ``top_k`` with the tree's best documents and return the number of bounds evaluated.

        Each query runs a depth-first search on its own stack, visiting the child with the highest bound first and
        pruning subtrees that cannot enter its top k. Queries advance in lockstep, so each step is vectorized.
        """
        n_items = len(queries.offsets) - 1
        node_stacks, bound_stacks = np.empty((2, n_items, self.n_documents), np.int64)
        node_stacks[:, 0], bound_stacks[:, 0] = (
            len(self.max_counts) - 1,
            np.iinfo(np.int64).max,
        )
        stack_sizes = np.ones(n_items, np.int64)
        n_bounds = 0
        while (query_ids := np.flatnonzero(stack_sizes)).size:
            stack_sizes[query_ids] -= 1
            nodes = node_stacks[query_ids, stack_sizes[query_ids]]
            bounds = bound_stacks[query_ids, stack_sizes[query_ids]]
            is_candidate = top_k.admit(query_ids, bounds, self.min_places[nodes])
            to_add = is_candidate & (nodes < self.n_documents)
            to_expand = is_candidate & (nodes >= self.n_documents)
            top_k.add(query_ids[to_add], bounds[to_add], self.min_places[nodes[to_add]])

            child_indices, n_children = _gather_segment_indices(
                self.child_offsets, nodes[to_expand]
            )
            query_ids = np.repeat(query_ids[to_expand], n_children)
            nodes = self.children[child_indices]
            bounds = self._bounds(queries, query_ids, nodes)
            n_bounds += len(bounds)
            to_push = np.flatnonzero(
                top_k.admit(query_ids, bounds, self.min_places[nodes])
            )
            to_push = to_push[
                np.lexsort(
                    (
                        -self.min_places[nodes[to_push]],
                        bounds[to_push],
                        query_ids[to_push],
                    )
                )
            ]
            query_ids = query_ids[to_push]
            stack_indices = (
                stack_sizes[query_ids]
                + np.arange(len(query_ids))
                - np.searchsorted(query_ids, query_ids)
            )
            (
                node_stacks[query_ids, stack_indices],
                bound_stacks[query_ids, stack_indices],
            ) = (nodes[to_push], bounds[to_push])
            stack_sizes += np.bincount(query_ids, minlength=n_items)
        return n_bounds

    def _bounds(
        self, queries: QueryItems, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """For each (query, node) pair, compute an upper bound on the score of any document in the node's subtree."""
        if (
            len(query_ids) > 1
            and (queries.offsets[query_ids + 1] - queries.offsets[query_ids]).sum()
            > _TERMS_PER_BATCH
        ):
            halves = zip(np.array_split(query_ids, 2), np.array_split(nodes, 2))
            return np.concatenate([self._bounds(queries, *half) for half in halves])
        term_indices, n_terms = _gather_segment_indices(queries.offsets, query_ids)
        max_tf = self.max_counts[
            np.repeat(nodes, n_terms), queries.terms[term_indices]
        ].astype(np.int64)
        term_scores = (
            UNIT
            * max_tf
            // (
                COUNT_FACTOR * max_tf
                + np.repeat(NORM_FACTOR * self.min_norms[nodes], n_terms)
            )
        )
        return np.add.reduceat(
            queries.weights[term_indices] * term_scores,
            lengths_to_offsets(n_terms)[:-1],
        )


def _build_child_lists(counts: np.ndarray) -> list[list[int]]:
    """Return the children of each internal node, in bottom-up order.

    Each path is encoded as an integer bitset with one bit per term. Sorting the bitsets makes each subtree contiguous,
    so the tree can be built from the longest common prefix (LCP) lengths of adjacent paths.
    """
    paths = [int.from_bytes(row.tobytes()) for row in np.packbits(counts > 0, axis=1)]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    lcp_lengths = [
        (left >> (left ^ right).bit_length()).bit_count()
        for left, right in pairwise(sorted(paths))
    ]
    child_lists = []
    depth_stack = [0]
    children_stack = [[]]
    for node, length in zip(order, [*lcp_lengths, 0]):
        while depth_stack[-1] > length:
            depth_stack.pop()
            child_lists.append([*children_stack.pop(), node])
            node = len(paths) + len(child_lists) - 1
        if depth_stack[-1] < length:
            depth_stack.append(length)
            children_stack.append([])
        children_stack[-1].append(node)
    return child_lists + children_stack


def _gather_segment_indices(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all elements in the given segments, and the length of each segment."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    starts = lengths_to_offsets(lengths)
    return (
        np.arange(starts[-1]) + np.repeat(offsets[segment_ids] - starts[:-1], lengths),
        lengths,
    )
