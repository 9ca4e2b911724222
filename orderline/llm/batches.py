"""Working on Arrow batches of texts inside a task, a bounded number of bytes at a time."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\r\f\v"
# Every ASCII character that is neither a letter nor a digit.
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The words of some texts, so that work on a word can be done once however often it comes.

    Text `i` consists of the entries `codes[offsets[i]:offsets[i + 1]]` of the vocabulary.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def iter_text_slices(
    columns: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut texts, and columns beside them, after about `size` bytes. Null texts become empty."""
    texts = columns[0].fill_null("").cast(pa.large_string())
    _, offsets = to_byte_buffers(texts)
    cuts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield [column[start:end] for column in (texts, *columns[1:])]


def text_udf(
    function: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of one that takes `text_slices` and gives one value per text.

    Spark's own batches hold up to 64 MB, copied several times outside the executor's heap. A
    session that sets no limit of its own therefore gets that of `BATCH_BYTES`, and keeps it.
    """
    settings = SparkSession.active().conf
    if settings.get(BATCH_BYTES_SETTING, None) is None:
        settings.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def on_batch(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [function(*sliced) for sliced in iter_text_slices(columns, size)]
        )
        release_freed_memory()
        return values

    on_batch.__name__ = function.__name__
    return arrow_udf(on_batch, return_type)


def release_freed_memory() -> None:
    """Hand back to the system what Arrow and the C library have kept for later use.

    Workers outlive their tasks, and each would hold on to the most that it ever needed.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary array, and the offsets of its values in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `text_bytes`: a large binary array, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split large strings into their runs of characters other than the ASCII `separators`."""
    data, text_offsets = to_byte_buffers(texts)
    in_word = np.isin(np.arange(256), list(separators), invert=True)[data]
    opens_word = in_word.copy()
    opens_word[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(data)]
    opens_word[text_starts] = in_word[text_starts]

    kept = data[in_word]
    words = from_byte_buffers(
        kept, np.append(np.flatnonzero(opens_word[in_word]), len(kept))
    )
    encoded = words.view(pa.large_string()).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(opens_word), text_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut `values` into one list between each two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Put arrays of one length side by side."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand directly before it."""
    places = np.arange(len(values))
    run_starts = places.copy()
    run_starts[1:][values[1:] == values[:-1]] = 0
    return places - np.maximum.accumulate(run_starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers into 64 random-looking bits: the SplitMix64 output function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
