"""Helpers for processing text within a task: size-bounded batches, and flat arrays with offsets for nested lists."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dwellmark.functions.sql_text import quoted

# Target amount of text that a task processes at a time. Texts are never split, so a slice can exceed this size.
SLICE_BYTES = 4 * 1024 * 1024


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most `limit` plus the size of its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], *cols: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices with about `limit` bytes in the given columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in cols
        )
        yield from (batch[rows] for rows in cuts(sizes, limit))


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `kernel` to batches of texts without a shuffle, returning the `keep` and result columns per document.

    Null texts are passed to the kernel as empty strings. A result column replaces a `keep` column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep_cols = [name for name in keep if name.lower() not in result_schema.names]
    input_df = with_positional_names(
        docs.select(*map(quoted, dict.fromkeys([*keep_cols, "text"])))
    )
    schema = StructType([*input_df.schema.fields[: len(keep_cols)], *result_schema])
    names = schema.names

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                [
                    *batch.columns[: len(keep_cols)],
                    *kernel(batch["text"].fill_null("")),
                ],
                names=names,
            )

    return input_df.mapInArrow(apply_kernel, schema).toDF(
        *keep_cols, *result_schema.names
    )


def with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename every column except `text` by position, because `mapInArrow` does not support all column names."""
    return docs.toDF(
        *(
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of each item's parent list. Null lists are treated as empty."""
    return offsets_to_group_ids(
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each group. Empty groups sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of signed integers, using a much faster plain sort if value and index fit an int64."""
    index_bits = len(values).bit_length()
    min_value = int(values.min(initial=0))
    if (int(values.max(initial=0)) - min_value).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(
        (values.astype(np.int64) - min_value) << index_bits | np.arange(len(values))
    ) & (2**index_bits - 1)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The input must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), sizes_to_offsets([])
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
