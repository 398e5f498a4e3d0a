"""Flat-array representations of the words and sliding word windows (n-grams) in a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from blotterlake.llm.batches import (
    split_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Translation tables for splitting text. Each maps a byte to a class; a word is a run of the same non-zero class.
BY_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
BY_PUNCTUATION = bytes(byte in _LETTERS_AND_DIGITS for byte in range(256))
KEEPING_PUNCTUATION = bytes(
    non_space + alnum for non_space, alnum in zip(BY_WHITE_SPACE, BY_PUNCTUATION)
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, concatenated in text order.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in the vocabulary.
        bounds: The index of each text's first word, followed by the total word count.
        starts: Each word's start byte offset in the concatenated texts.
        ends: Each word's end byte offset (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes, lower: bool = False) -> "Words":
        """Split texts, which must be non-null, into words. With ``lower``, lowercase ASCII letters first."""
        data, offsets = flatten_to_bytes(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
        encoded = (
            split_bytes(data.lower() if lower else data, run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        starts = run_offsets[word_runs]
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            np.searchsorted(starts, offsets),
            starts,
            run_offsets[word_runs + 1],
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary word, stable across tasks, followed by 0 for the padding code."""
        return np.array(
            [
                *map(
                    xxhash.xxh3_64_intdigest,
                    self.vocabulary.to_numpy(zero_copy_only=False),
                ),
                0,
            ],
            np.uint64,
        )

    def windows(self, width: int, short_texts: bool = False) -> "Windows":
        """Build sliding windows of ``width`` words per text. With ``short_texts``, pad shorter texts to one window."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(
            lengths - width + 1, np.minimum(lengths, 1) if short_texts else 0
        )
        window_starts = concat_ranges(self.bounds[:-1], counts)
        bounds = lengths_to_offsets(counts)
        columns = []
        for offset in range(width):
            columns.append(self.codes.take(window_starts + offset, mode="clip"))
            columns[-1][bounds[:-1][(counts > 0) & (lengths <= offset)]] = len(
                self.vocabulary
            )
        return Windows(self, window_starts, bounds, columns)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of consecutive words (n-grams), concatenated in text order.

    Attributes:
        words: The underlying words.
        firsts: The index of each window's first word in ``words``.
        bounds: The index of each text's first window, followed by the total window count.
        columns: One array of word codes per position in the window.
    """

    words: Words
    firsts: np.ndarray
    bounds: np.ndarray
    columns: list[np.ndarray]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window, stable across tasks."""
        word_hashes = self.words.vocabulary_hashes()
        hashes = np.zeros(len(self.firsts), np.uint64)
        for column in self.columns:
            hashes = splitmix64(hashes ^ word_hashes[column])
        return hashes

    def numbers(self, per_text: bool) -> np.ndarray:
        """Assign zero-based window ids in order of first appearance. Unlike hashes, these ids cannot collide.

        With ``per_text``, identical windows in different texts get different ids.
        """
        base = len(self.words.vocabulary) + 1
        keys = (
            bounds_to_text_indices(self.bounds)
            if per_text
            else np.zeros(len(self.firsts), np.int64)
        )
        for column in self.columns:
            if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
                keys = _dictionary_encode(keys)
            keys = keys * base + column
        return _dictionary_encode(keys)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows within each text. Return first-occurrence indices and per-text offsets into them."""
        running_max_id = np.maximum.accumulate(self.numbers(per_text=True))
        first_indices = np.flatnonzero(np.diff(running_max_id, prepend=-1))
        return first_indices, np.searchsorted(first_indices, self.bounds)


def bounds_to_text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each word or window belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
