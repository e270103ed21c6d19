"""Text column batches stored as contiguous bytes, and an Arrow UDF helper to process them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.llm import arrays

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Texts(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def binaries(self) -> pa.BinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def strings(self) -> pa.StringArray:
        """Return the texts as an Arrow string array."""
        return self.binaries().view(pa.string())

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, texts) chunks of about ``chunk_bytes`` without splitting any text."""
        bounds = arrays.run_offsets(
            arrays.run_start_mask(self.offsets[:-1] // chunk_bytes)
        ).tolist()
        for start, end in zip(bounds, bounds[1:] or [0]):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each given byte span of ``data`` as a separate text."""
        return Texts(
            self.data[arrays.concat_ranges(starts, ends - starts)],
            arrays.lengths_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy with spans of ``data`` removed. Spans must be sorted and not cross texts."""
        n_removed = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[~arrays.spans_to_mask(starts, ends, len(self.data))],
            self.offsets - n_removed,
        )

    def character_positions(self, byte_positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return byte_positions - np.searchsorted(continuations, byte_positions)

    def characters_before(self, rows: np.ndarray) -> np.ndarray:
        """Return the starting character offset of each given row."""
        return self.character_positions(self.offsets[rows])

    def lower(self) -> "Texts":
        """Lowercase the texts, preserving character positions."""
        return Texts.of(pc.utf8_lower(self.strings()))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each row's index."""
        encoded = self.binaries().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, deterministic across tasks."""
        lengths = self.lengths
        packed = arrays.sliding_uint64(self.data)
        n_blocks, n_tail_bytes = lengths >> 3, lengths & 7
        end_bit = np.uint64(1) << (8 * n_tail_bytes).astype(np.uint64)
        tail_blocks = packed[self.offsets[1:] - n_tail_bytes] & (end_bit - 1) | end_bit
        hashes = arrays.positional_hashes(tail_blocks, n_blocks + 1)
        long_rows = np.flatnonzero(lengths >= 8)
        counts = n_blocks[long_rows]
        block_starts = np.repeat(
            self.offsets[long_rows], counts
        ) + 8 * arrays.concat_ranges(0, counts)
        hashes[long_rows] += arrays.sequence_hashes(
            packed[block_starts], arrays.lengths_to_offsets(counts)
        )
        return hashes

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the class (0 to 255) of the character it belongs to."""
        ascii_classes = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        encoded = pa.array(code_points).dictionary_encode()
        class_lookup = np.array(
            [classify(chr(code)) for code in encoded.dictionary.to_pylist()], np.uint8
        )
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(class_lookup[encoded.indices.to_numpy()], widths)
        return classes

    def runs(self, classes: np.ndarray) -> "Words":
        """Split each text into maximal runs of bytes with the same class, dropping class 0."""
        is_boundary = np.append(arrays.run_start_mask(classes), True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[bounds[:-1]])
        starts = bounds[word_runs]
        ends = bounds[word_runs + 1]
        word_texts = Texts(
            self.data.compress(classes.astype(bool)),
            arrays.lengths_to_offsets(ends - starts),
        )
        return Words(word_texts, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> "Words":
        """Split on ASCII whitespace (space, and tab through carriage return)."""
        return self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 4))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's bytes and span, plus the index of each text's first word."""

    spelled: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The source row index of each word."""
        return arrays.offsets_to_segment_ids(self.offsets)


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF over bounded chunks of rows."""

    def apply_kernel(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        chunks = Texts.of(texts).chunks(chunk_bytes)
        return pa.concat_arrays(
            [kernel(chunk, *(c[rows] for c in columns)) for rows, chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        text_col, *extra_cols
    )
