"""Words of texts as 64-bit hashes, and hashes of word windows, in numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Words a worker remembers the hash of; the memory starts afresh beyond that.
REMEMBERED = 100_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the runs of bytes between ASCII white space (which is what bytes.split cuts at)."""
    words = text.split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total *= _FACTOR
        total += words[i : i + n]
    return mixed(total)


def portions(
    batches: Iterator[pa.RecordBatch], max_words: int, prepare: Callable[[bytes], bytes] = bytes
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Cut batches with the text (binary) in the last column into slices of bounded size.

    Yields each slice and the word hashes of its texts.  A slice ends once it has ``max_words`` words.
    """
    for batch in batches:
        begin, words, n = 0, [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            words.append(word_hashes(prepare(text.as_py() or b"")))
            n += len(words[-1])
            if n >= max_words:
                yield batch.slice(begin, i + 1 - begin), words
                begin, words, n = i + 1, [], 0
        if words:
            yield batch.slice(begin), words
