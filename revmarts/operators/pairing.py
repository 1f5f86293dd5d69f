"""Pairs of two sides' rows as Arrow columns, made from one sorted stream of both."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

READ_ROWS = 50_000  # input rows paired at a time
TABLE_ROWS = 1_000_000  # pairs in one table, up to the last left row's own


def paired_tables(batches: Iterator[pa.RecordBatch], cell: list[str], left: list[str], right: list[str]) -> Iterator[pa.Table]:
    """Each left row with every right row of its cell, as tables of limited size.

    The rows come sorted by the columns ``cell``, the right rows of a cell
    (``_is_order``) before its left ones. So only the right rows of the latest
    cell are kept. A left row without any gets one row if it is ``_whole``.
    """
    kept: list[pa.RecordBatch] = []
    held, enough = 0, READ_ROWS
    for batch in batches:
        kept.append(batch)
        held += batch.num_rows
        if held >= enough:
            rows = pa.Table.from_batches(kept).combine_chunks()
            yield from _pairs(rows, cell, left, right)
            kept = _latest_right_rows(rows, cell).to_batches()
            held = sum(b.num_rows for b in kept)
            enough = held + max(held, READ_ROWS)
    if kept:
        yield from _pairs(pa.Table.from_batches(kept).combine_chunks(), cell, left, right)


def _cells(rows: pa.Table, cell: list[str]) -> np.ndarray:
    """Number of each row's cell, from 0. Rows with a NULL in ``cell`` are cells of their own."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for name in cell:
        values = rows[name]
        new[1:] |= pc.fill_null(pc.not_equal(values[1:], values[:-1]), True).to_numpy()
    return np.cumsum(new)


def _latest_right_rows(rows: pa.Table, cell: list[str]) -> pa.Table:
    number = _cells(rows, cell)
    latest = rows.slice(int(np.searchsorted(number, number[-1])))
    return latest.filter(latest["_is_order"]).combine_chunks()


def _pairs(rows: pa.Table, cell: list[str], left: list[str], right: list[str]) -> Iterator[pa.Table]:
    number, is_right = _cells(rows, cell), rows["_is_order"].to_numpy()
    lefts, rights = rows.filter(pa.array(~is_right)), rows.filter(pa.array(is_right)).select(right)
    if not lefts.num_rows:
        return
    per_cell = np.bincount(number[is_right], minlength=number[-1] + 1)
    own = number[~is_right]
    matches, first = per_cell[own], (np.cumsum(per_cell) - per_cell)[own]
    times = np.where(matches > 0, matches, lefts["_whole"].to_numpy())
    before = np.cumsum(times) - times
    cuts = np.flatnonzero(np.diff(before // TABLE_ROWS)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(times)]):
        n = times[start:end]
        if not n.sum():
            continue
        lo, hi = first[start], (first + matches)[end - 1]
        at_left = pa.array(np.repeat(np.arange(len(n), dtype=np.int32), n))
        at_right = np.arange(n.sum()) + np.repeat(first[start:end] - lo - (before[start:end] - before[start]), n)
        alone = np.repeat(matches[start:end] == 0, n)
        at_right = pa.array(at_right.astype(np.int32), mask=alone)
        columns = {c: _taken(lefts[c].slice(start, end - start), at_left) for c in left}
        columns |= {c: _taken(rights[c].slice(lo, hi - lo), at_right) for c in right}
        yield pa.table(columns | {"has_matching_order": pa.array(~alone)})


def _taken(column: pa.ChunkedArray, at: pa.Array) -> pa.Array:
    """The column's values at ``at``; texts as codes of a dictionary, so that none is copied."""
    values = column.combine_chunks()
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        return values.take(at)
    coded = values.dictionary_encode()
    return pa.DictionaryArray.from_arrays(coded.indices.take(at), coded.dictionary)
