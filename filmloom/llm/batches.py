"""Utilities for processing Arrow batches of text within a task, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 48 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i contains ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        flat_tokens = tokens.flatten()
        is_non_empty = pc.greater(pc.binary_length(flat_tokens), 0)
        encoded = flat_tokens.filter(is_non_empty).dictionary_encode()
        bounds = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which holds one integer per distinct word, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.bounds])


class WordCache:
    """A per-word cache of ``compute`` results that is cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the values for ``words`` in input order, computing any cache misses. Words must be distinct."""
        if self._words is None or self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._words, self._values = words[:0], self._compute([])
        # Build the hash table from the requested words rather than the much larger cache.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.to_pylist())]
        )
        return self._values.take(cache_indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``SLICE_BYTES`` plus one value per slice."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch[start:end]
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
