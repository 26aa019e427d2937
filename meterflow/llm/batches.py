"""Vectorized helpers for processing Arrow batches in size-bounded slices, without per-word Python calls."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `limit` string bytes or list items. Any excess is smaller than the slice's last value."""
    sizes = np.asarray(
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return (
        slice(*bounds) for bounds in pairwise(find_run_boundaries(slice_ids).tolist())
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to one slice of strings or lists at a time. Values must not be null."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, limit):
                yield func(values[row_slice])

    return F.arrow_udf(apply_to_slices, return_type)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each item's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the items of each list delimited by `offsets`. Empty lists sum to zero."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]))
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.float64
    )
    return sums


def unpack(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items and offsets of a list array."""
    return lists.flatten(), sizes_to_offsets(pc.list_value_length(lists).fill_null(0))


def pack(items, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the string offsets into it."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def flat_map(lists: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Flat-map `func` over the items of each list, evaluating each distinct item only once."""
    items, offsets = unpack(lists)
    encoded = items.dictionary_encode()
    expanded, expanded_offsets = unpack(func(encoded.dictionary).take(encoded.indices))
    return pack(expanded, expanded_offsets[offsets])


def apply_by_mask(
    values: pa.Array, mask, if_true: Callable, if_false: Callable
) -> pa.Array:
    """Apply `if_true` to the values selected by `mask` and `if_false` to the rest, preserving order."""
    mask = np.asarray(mask, bool)
    results = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    return results.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )


def split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts).cast(pa.string())
    empty_as_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    return pack(*unpack(pc.ascii_split_whitespace(empty_as_null)))


def lower_words(texts: pa.Array, within: str | None = None) -> pa.Array:
    """Lowercase ASCII letters and split each text on ASCII whitespace.

    If `within` is given, any ASCII character not in it is also treated as a delimiter.
    """
    translation_table = bytes(range(256)).lower()
    if within is not None:
        translation_table = bytes(
            byte if byte > 127 or chr(byte) in within else ord(" ")
            for byte in translation_table
        )
    data, offsets = unpack_bytes(texts)
    return split_on_whitespace(
        pack_bytes(data.tobytes().translate(translation_table), offsets, pa.string())
    )


def extract_lowercase_words(texts: pa.Array) -> pa.Array:
    """Split each text into Unicode-lowercased words, dropping ASCII digits and punctuation."""
    return lower_words(pc.utf8_lower(texts), within=string.ascii_lowercase)
