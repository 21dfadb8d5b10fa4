"""Exact BM25 ranking of all documents for each query item, using integer scores.

The first pass reduces each document to its length and its query term frequencies. In the second pass, each task builds
trees over its partition of those vectors and searches them for every item. Only each task's top-k documents are
shuffled, and documents are never grouped by term, so frequent terms and duplicate documents do not cause skew.

For N documents with L terms in total, a term with document frequency df has weight
floor(1000 ln((2N + 2) / (2df + 1))), and a document of n terms has length norm 100 - 25 + 25 n N div L.
This is BM25 with k1 = 1.2 and b = 0.25.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, explode

from billherald.llm.batches import (
    as_list_array,
    as_numpy,
    map_column,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from billherald.llm.document_tree import DocumentTree, QueryItems, TopDocuments
from billherald.llm.documents import select_texts, sanitize_text
from billherald.operators.skew import top_k
from billherald.session import materialize, scratch_scope

TOP_K = 20
# BM25 length normalization parameter b, as a percentage.
LENGTH_PERCENT = 25
WEIGHT_UNIT = 1000

# Items are broadcast in blocks of this many characters. Each block requires its own two passes.
BLOCK_CHARACTERS = 4 << 20
# Maximum number of items per query group, and maximum number of cells in a tree's term count matrix.
PANEL_ITEMS, TREE_CELLS = 256, 1 << 24

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_HIT_SCHEMA = "item long, item_id long, doc_id long, score long"


class _QueryGroup(NamedTuple):
    """Items that share document trees. ``columns`` holds their term ids by descending document frequency."""

    numbers: np.ndarray
    item_ids: pa.Array
    items: QueryItems
    columns: np.ndarray


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = TOP_K,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return each item's ``top`` documents with a positive score.

    ``items`` has columns ``item_id`` and ``text``. The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and
    ``score``. Terms are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Every occurrence of
    a term in an item counts. Ties are broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms and never match. Texts are not truncated. Every row of ``documents`` is a
    separate document, including duplicates. Duplicate items are ranked once, while different texts with the same or a
    null item id are ranked separately. Extra columns are ignored, and empty input gives an empty result.
    """
    if top < 1:
        raise ValueError("A ranking has at least one place")
    rankings = []
    for block in _split_into_blocks(items, block_characters):
        with scratch_scope(documents.sparkSession) as persist_result:
            hits = _search_block(select_texts(documents), block, top)
            ranked = top_k(
                hits, ["item"], [desc("score"), asc_nulls_last("doc_id")], top, "rank"
            )
            rankings.append(
                persist_result(
                    ranked.select("item_id", "rank", "doc_id", "score"), "rankings"
                )
            )
    return reduce(DataFrame.union, rankings)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts into a flat binary array of terms and per-text offsets."""
    encoded = as_numpy(texts.cast(pa.large_binary()))
    data = np.frombuffer(
        b"\0".join([*encoded, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = data != 0
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(boundaries[1::2] - boundaries[::2])),
        pa.py_buffer(data[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(boundaries) // 2, buffers)
    return terms, np.searchsorted(
        boundaries[::2], lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def _split_into_blocks(items: DataFrame, block_characters: int) -> Iterator[list[Row]]:
    """Deduplicate items and yield at least one block. Only a single oversized item can exceed the size limit."""
    distinct_items = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    block, block_size = [], 0
    for item in distinct_items.filter("text != ''").toLocalIterator():
        if block and block_size + len(item.text) > block_characters:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += len(item.text)
    yield block


def _search_block(texts: DataFrame, block: list[Row], top: int) -> DataFrame:
    """Return the top documents per partition for each item in a block."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    item_texts = pa.array([item.text for item in block], pa.string())
    vocabulary = split_terms(item_texts)[0].unique()
    vocabulary_bc = broadcast(vocabulary)
    vector_schema = "length long, terms array<int>, counts array<int>"
    vectors = materialize(
        map_column(
            texts,
            "text",
            lambda batch: _vectorize_texts(batch, vocabulary_bc.value),
            vector_schema,
        ),
        "vectors",
    )

    n_documents, n_terms = vectors.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_freq_table = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    item_ids = pa.array([item.item_id for item in block], pa.int64())
    query_groups_bc = broadcast(
        list(
            _build_query_groups(
                item_ids,
                _vectorize_texts(item_texts, vocabulary),
                doc_freqs,
                n_documents,
            )
        )
    )

    sorted_vectors = vectors.filter("size(terms) > 0").sortWithinPartitions(
        asc_nulls_last("doc_id")
    )
    return sorted_vectors.mapInArrow(
        partial(_search_partition, query_groups_bc, n_documents, n_terms, top),
        _HIT_SCHEMA,
    )


def _vectorize_texts(
    texts: pa.Array, vocabulary: pa.Array
) -> dict[str, np.ndarray | pa.ListArray]:
    """Return each text's ``length`` in terms, its distinct in-vocabulary ``terms`` and their ``counts``."""
    terms, offsets = split_terms(texts)
    term_ids = as_numpy(pc.index_in(terms, vocabulary).fill_null(-1))
    packed_keys, counts = np.unique(
        (offsets_to_segment_ids(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    list_offsets = np.searchsorted(packed_keys, np.arange(len(offsets)) << 32)
    list_columns = {"terms": packed_keys & 0xFFFFFFFF, "counts": counts}
    return {"length": np.diff(offsets)} | {
        name: as_list_array(values.astype(np.int32), list_offsets)
        for name, values in list_columns.items()
    }


def _build_query_groups(
    item_ids: pa.Array, vectors: dict, doc_freqs: np.ndarray, n_documents: int
) -> Iterator[_QueryGroup]:
    """Yield groups of items with IDF-weighted terms, dropping terms with zero document frequency or zero weight."""
    compute_idf = np.vectorize(
        lambda doc_freq: math.floor(
            WEIGHT_UNIT * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        ),
        "q",
    )
    terms = as_numpy(vectors["terms"].values)
    item_indices = as_numpy(vectors["terms"].value_parent_indices())
    weights = compute_idf(doc_freqs)[terms] * as_numpy(vectors["counts"].values)
    is_scored = (doc_freqs[terms] > 0) & (weights > 0)
    for group_id in np.unique(item_indices[is_scored] // PANEL_ITEMS):
        in_group = is_scored & (item_indices // PANEL_ITEMS == group_id)
        group_items, lengths = np.unique(item_indices[in_group], return_counts=True)
        (_, columns), column_indices = np.unique(
            [-doc_freqs[terms[in_group]], terms[in_group]], axis=1, return_inverse=True
        )
        yield _QueryGroup(
            group_items,
            item_ids.take(group_items),
            QueryItems(
                lengths_to_offsets(lengths), column_indices.ravel(), weights[in_group]
            ),
            columns,
        )


def _search_partition(
    panels: Broadcast,
    n_documents: int,
    n_terms: int,
    top: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top documents for each item in the broadcast query groups (``panels``).

    Documents must be sorted by ascending id, since row position breaks ties. Hits from each tree prune later trees.
    """
    top_docs_by_group = [
        TopDocuments(len(group.numbers), top) for group in panels.value
    ]
    doc_ids = []
    row_offset = 0
    for batch in batches:
        # Use Python integers because the product can overflow 64 bits.
        scaled_lengths = [
            LENGTH_PERCENT * length * n_documents // n_terms
            for length in batch["length"].to_pylist()
        ]
        norms = 100 - LENGTH_PERCENT + np.array(scaled_lengths, np.int64)
        for group, top_docs in zip(panels.value, top_docs_by_group):
            for rows, counts in _build_count_matrices(batch, group.columns):
                DocumentTree(counts, norms[rows], row_offset + rows).search(
                    group.items, top_docs
                )
        # Copy the ids, since a slice would keep the whole batch in memory.
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        row_offset += batch.num_rows
    for group, top_docs in zip(panels.value, top_docs_by_group):
        item_indices, _ = hit_indices = top_docs.scores.nonzero()
        yield from pa.table(
            {
                "item": group.numbers[item_indices],
                "item_id": group.item_ids.take(item_indices),
                "doc_id": pa.chunked_array(doc_ids, pa.int64()).take(
                    top_docs.places[hit_indices]
                ),
                "score": top_docs.scores[hit_indices],
            }
        ).to_batches()


def _build_count_matrices(
    batch: pa.RecordBatch, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a term count matrix per tree, for the rows containing any term in ``columns``."""
    column_indices = as_numpy(
        pc.index_in(batch["terms"].flatten(), pa.array(columns, pa.int32())).fill_null(
            -1
        )
    )
    is_query_term = column_indices >= 0
    column_indices = column_indices[is_query_term]
    counts = as_numpy(batch["counts"].flatten())[is_query_term]
    rows, lengths = np.unique(
        as_numpy(batch["terms"].value_parent_indices())[is_query_term],
        return_counts=True,
    )
    offsets = lengths_to_offsets(lengths)
    rows_per_tree = max(TREE_CELLS // len(columns), 1)
    for start in range(0, len(rows), rows_per_tree):
        chunk_offsets = offsets[start : start + rows_per_tree + 1]
        chunk = slice(chunk_offsets[0], chunk_offsets[-1])
        matrix = np.zeros(
            (len(chunk_offsets) - 1, len(columns)),
            np.min_scalar_type(counts[chunk].max()),
        )
        matrix[offsets_to_segment_ids(chunk_offsets), column_indices[chunk]] = counts[
            chunk
        ]
        yield rows[start : start + rows_per_tree], matrix
