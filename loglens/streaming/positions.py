"""Per-file state of passed line numbers, kept as merged ranges.

A log file is delivered whole (and sometimes again), so the line numbers
already passed for one path collapse into very few ``[start, end]`` ranges.
Keeping those ranges per path and block of line numbers, instead of one
state entry per line, makes the de-duplication state grow with the number
of files (and blocks), not of lines, while no group holds more than one
block of a file.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Shipped to Python workers by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "path string, line_no long, line string"

# Line numbers per state group: a file is split into blocks of this many
# positions so that no group grows with the length of one file.
POSITION_BLOCK = 65536
STATE_SCHEMA = "starts array<long>, ends array<long>"


def runs(sorted_numbers: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive runs of sorted, distinct integers as ``(start, end)`` ranges."""
    if len(sorted_numbers) == 0:
        return []
    breaks = np.nonzero(np.diff(sorted_numbers) != 1)[0]
    starts = np.concatenate(([sorted_numbers[0]], sorted_numbers[breaks + 1]))
    ends = np.concatenate((sorted_numbers[breaks], [sorted_numbers[-1]]))
    return list(zip(starts.tolist(), ends.tolist()))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def unseen(numbers: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    """Mask of the numbers outside every range (ranges sorted and disjoint)."""
    if not ranges:
        return np.ones(len(numbers), dtype=bool)
    starts = np.array([a for a, _ in ranges])
    ends = np.array([b for _, b in ranges])
    idx = np.searchsorted(starts, numbers, side="right") - 1
    inside = (idx >= 0) & (numbers <= ends[np.clip(idx, 0, None)])
    return ~inside


def pass_new_positions(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit the rows of one ``(path, block)`` group whose line numbers have not passed before."""
    ranges: list[tuple[int, int]] = []
    if state.exists:
        starts, ends = state.get
        ranges = list(zip(list(starts), list(ends)))
    for batch in batches:
        batch = batch.drop_duplicates("line_no")
        fresh = batch[unseen(batch["line_no"].to_numpy(), ranges)]
        if len(fresh):
            yield fresh[["path", "line_no", "line"]]
            ranges = merge_ranges(ranges + runs(np.sort(fresh["line_no"].to_numpy())))
    state.update(([a for a, _ in ranges], [b for _, b in ranges]))
