"""Substring deduplication, with a count-min sketch (Cormode and Muthukrishnan, 2005) as a prefilter.

1. Each document block builds a sketch of its windows, and the sketches are merged per shard. The merged sketch
   grows with the corpus, so it never saturates, and each block receives only the estimates for its own windows.
2. A count-min sketch never underestimates, so a window with an estimated count of 1 is unique. Only the remaining
   candidates are grouped, by a 96-bit fingerprint, to find their first occurrence.
3. Each block removes the words covered by any later occurrence.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmart.llm.arrays import RaggedArray, mix_hash, is_run_start
from tillmart.llm.shards import DocumentBlocks, PartitionLayout, ShardRequest
from tillmart.llm.words import Words, rolling_hashes, window_starts

# Each shard holds a table of small sketches with 3 rows of 16 counters. A window's 32-bit cell encodes a sketch
# index and one counter index per row, so a block's sparse sketch takes four bytes per window.
_ROWS, _COLUMN_BITS = 3, 4
_SKETCH_CELL_DTYPE = np.dtype("<u4")
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u4"),
        ("doc_id", "<i8"),
        ("word", "<i4"),
        ("later", "?"),
    ]
)
_FIRST_OCCURRENCE = -1


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. Words are split on ASCII whitespace
    and compared without normalization. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``
    and ``text`` (the remaining words joined by single spaces). Other columns are ignored.

    A null text has no words, and no words are removed from a text shorter than the window. Rows with the same id
    are ordered by row hash, and only one of a set of duplicate rows keeps its words. Null ids sort last.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(docs.select(col("doc_id").cast("long"), "text"), layout)
    estimates = blocks.ask(
        ShardRequest(
            partial(_build_sketch_records, window),
            _SKETCH_CELL_DTYPE,
            estimated_repeated,
            np.dtype(bool),
        )
    )
    duplicates = blocks.ask(
        ShardRequest(
            partial(_find_candidate_windows, window),
            _OCCURRENCE_DTYPE,
            _duplicate_positions,
            np.dtype("<i4"),
        ),
        estimates,
    )
    return blocks.each(
        partial(_remove_duplicate_windows, window),
        "doc_id long, n_words long, n_removed long, text string",
        duplicates,
    )


def estimated_repeated(cells: np.ndarray) -> np.ndarray:
    """Merge sparse sketches and return a mask of the cells whose minimum counter is at least two."""
    sketch_ids = (cells >> (_ROWS * _COLUMN_BITS)).astype(np.intp)
    is_repeated = np.ones(len(cells), bool)
    for row in range(_ROWS):
        counter_ids = sketch_ids << _COLUMN_BITS | (cells >> (row * _COLUMN_BITS)) & (
            2**_COLUMN_BITS - 1
        )
        sorted_ids = np.sort(counter_ids.astype(np.uint32))
        at_least_two = np.zeros(2 ** (32 - (_ROWS - 1) * _COLUMN_BITS), bool)
        at_least_two[sorted_ids[~is_run_start(sorted_ids)]] = True
        is_repeated &= at_least_two[counter_ids]
    return is_repeated


def _first_two_per_hash(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the first two occurrences of each value in sorted ``hashes``. Counters are capped at two."""
    mask = np.ones(len(hashes), bool)
    mask[2:] = hashes[2:] != hashes[:-2]
    return mask


def _build_sketch_records(
    window: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.verbatim(block["text"]).hashes()
    hashes = np.sort(
        rolling_hashes(words.values, window)[window_starts(words, window).values]
    )
    hashes = hashes[_first_two_per_hash(hashes)]
    return hashes, hashes.astype(_SKETCH_CELL_DTYPE)


def _find_candidate_windows(
    window: int, block: pa.Table, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows flagged by the sketch. Duplicates confirmed within the block go to arbitrary shards."""
    words = Words.verbatim(block["text"]).hashes()
    starts = window_starts(words, window).values
    hashes = rolling_hashes(words.values, window)
    starts = starts[np.argsort(hashes[starts])]
    starts = np.sort(
        starts[estimates[np.cumsum(_first_two_per_hash(hashes[starts])) - 1]]
    )

    candidates = np.zeros(len(starts), _OCCURRENCE_DTYPE)
    candidates["high"], candidates["low"] = (
        hashes[starts],
        rolling_hashes(words.values, window, seed=1)[starts],
    )
    candidates["doc_id"] = (
        block["doc_id"].fill_null(2**63 - 1).to_numpy()[words.owners()[starts]]
    )
    candidates[~_is_first_occurrence(candidates)] = (0, 0, 0, 0, True)
    candidates["word"] = starts
    keys = np.where(
        candidates["later"],
        mix_hash(hashes[starts] + starts.view(np.uint64)),
        candidates["high"],
    )
    order = np.argsort(keys)
    return keys[order], candidates[order]


def _is_first_occurrence(found: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each fingerprint, ordered by id and then by position in ``found``."""
    order = np.lexsort((found["doc_id"], found["low"], found["high"]))
    is_first = np.zeros(len(found), bool)
    is_first[order] = is_run_start(found["high"][order], found["low"][order])
    return is_first


def _duplicate_positions(found: np.ndarray) -> np.ndarray:
    return np.where(
        _is_first_occurrence(found) & ~found["later"], _FIRST_OCCURRENCE, found["word"]
    )


def _remove_duplicate_windows(
    window: int, block: pa.Table, later: np.ndarray
) -> pa.Table:
    words = Words.verbatim(block["text"])
    starts = later[later != _FIRST_OCCURRENCE]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_removed = RaggedArray(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": is_removed.sizes,
            "n_removed": is_removed.sums(),
            "text": words.joined(~is_removed.values),
        }
    )
