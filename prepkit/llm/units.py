"""Units for measuring passage length: byte-level and word-level views of a batch of texts.

The units of text ``i`` have batch indices ``bounds[i]`` to ``bounds[i + 1] - 1``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prepkit.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_spans,
    find_true_runs,
)


class ByteUnits:
    """Byte-level view of texts, where each byte value serves as both symbol and hash."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)

    def symbols(self) -> np.ndarray:
        """Return integers that preserve the units' equality and ordering within this batch."""
        return self.data

    def hashes(self) -> np.ndarray:
        """Return a hash of each unit that is stable across batches."""
        return self.data

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to start and end byte offsets in ``data``."""
        return starts, ends


class WordUnits:
    """Word-level view of texts split on ASCII whitespace, with the :class:`ByteUnits` interface."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._starts, self._ends = find_true_runs(self._in_word, self.text_bounds)
        self.bounds = np.searchsorted(self._starts, self.text_bounds)

    def symbols(self) -> np.ndarray:
        """Return the rank of each word in this batch's sorted vocabulary."""
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = words.dictionary_encode()
        return (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.uint32)[encoded.indices.to_numpy()]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self._starts, self._ends)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return byte offsets from the start of each range's first word to the end of its last."""
        return self._starts[starts], self._ends[ends - 1]


Unit = type[ByteUnits] | type[WordUnits]
