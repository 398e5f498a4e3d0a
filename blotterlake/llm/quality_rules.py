"""Quality filters that use word counts and compression ratios to detect repetitive text and incompressible noise."""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from blotterlake.llm.batches import apply_in_slices, lengths_to_offsets
from blotterlake.llm.documents import SYMBOLS, document_text
from blotterlake.llm.words import BY_WHITE_SPACE, WHITE_SPACE, Words

REPETITIVE = "repetitive"
INCOMPRESSIBLE = "incompressible"

_REPEAT_WINDOW = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
)
_ASSESSMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in _COUNT_FIELDS]
    + [
        (name, pa.float64())
        for name in ("ratio", "repetitive_share", "incompressible_share")
    ]
    + [("base_failed", pa.bool_()), ("band_failure", pa.string()), ("kept", pa.bool_())]
)


class CompressionBand(NamedTuple):
    """The allowed range of compressed-to-uncompressed size ratios for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Longer prose compresses better. The thresholds allow for scripts with two or three bytes per character;
# from 1 KiB up, Base64 (ratio 0.75 or higher) exceeds them.
PROSE_BANDS = (
    CompressionBand(0, 0.45, math.inf),
    CompressionBand(128, 0.36, 1.10),
    CompressionBand(256, 0.31, 0.98),
    CompressionBand(512, 0.26, 0.86),
    CompressionBand(1_024, 0.22, 0.75),
    CompressionBand(2_048, 0.19, 0.71),
    CompressionBand(4_096, 0.16, 0.68),
    CompressionBand(16_384, 0.13, 0.64),
    CompressionBand(65_536, 0.10, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Attributes:
        bands: Allowed compression ratios by length, ascending from 0 bytes. Applied to whole texts and to chunks.
        level: The zstandard level that the bands are calibrated for.
        chunk_bytes: Chunk size. Per-chunk checks catch low-quality sections that the overall ratio averages out.
        max_bad_share: Maximum fraction of a text's bytes in chunks that fall outside their band.
        min_words: Minimum number of words.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_bad_share: float = 0.25
    min_words: int = 50
    max_repeat_percent: int = 50

    def breach(self, uncompressed_bytes: int, compressed_bytes: int) -> str | None:
        """Return ``REPETITIVE`` or ``INCOMPRESSIBLE`` if the ratio is outside the band for this length, else None."""
        band = self.bands[bisect_right(self.bands, (uncompressed_bytes, math.inf)) - 1]
        if compressed_bytes < band.lowest * uncompressed_bytes:
            return REPETITIVE
        return (
            INCOMPRESSIBLE
            if compressed_bytes > band.highest * uncompressed_bytes
            else None
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and apply the rules to each full text, in one pass without a shuffle.

    A null or empty text has a null ratio and fails the minimum word count. Rows are evaluated independently, so
    null and duplicate ids do not matter. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id`` and:

        * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
          that duplicate an earlier line) and ``n_repeat_words``;
        * ``n_bytes``, the compression ``ratio``, and the fractions of bytes in chunks below and above their band;
        * ``base_failed`` (a word threshold failed), the ``band_failure`` if any, and ``kept`` if neither applies.
    """
    return docs.select("doc_id", _assessment_column(rules).alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, including duplicates, with all columns unchanged."""
    return docs.where(_assessment_column(rules)["kept"])


def _assessment_column(rules: QualityRules) -> Column:
    return apply_in_slices(
        partial(_assess_texts, rules),
        document_text(),
        from_arrow_type(_ASSESSMENT_TYPE).simpleString(),
    )


def _assess_texts(rules: QualityRules, texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    words = Words.of(texts, BY_WHITE_SPACE)
    texts_with_counts = zip(
        texts.cast(pa.binary()).to_pylist(),
        np.diff(words.bounds).tolist(),
        _count_repeated_words(words).tolist(),
    )
    assessments = []
    for text, n_words, n_repeat_words in texts_with_counts:
        base_failed = (
            n_words < rules.min_words
            or 100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        metrics = _character_counts(text) | _measure_compression(
            text, rules, compressor
        )
        flags = {
            "base_failed": base_failed,
            "kept": not base_failed and metrics["band_failure"] is None,
        }
        assessments.append(
            {"n_words": n_words, "n_repeat_words": n_repeat_words} | metrics | flags
        )
    return pa.array(assessments, _ASSESSMENT_TYPE)


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.windows(_REPEAT_WINDOW)
    ngram_ids = ngrams.numbers(per_text=True)
    repeated_starts = ngrams.firsts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.diff(lengths_to_offsets(is_covered)[words.bounds])


def _character_counts(text: bytes) -> dict:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return {
        "word_chars": len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS.encode())),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bytes": len(text),
    }


def _measure_compression(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> dict:
    if not text:
        return {
            "ratio": None,
            "repetitive_share": 0.0,
            "incompressible_share": 0.0,
            "band_failure": None,
        }
    bytes_by_failure = Counter()
    for start in range(0, len(text), rules.chunk_bytes):
        chunk = text[start : start + rules.chunk_bytes]
        bytes_by_failure[
            rules.breach(len(chunk), len(compressor.compress(chunk)))
        ] += len(chunk)

    compressed_bytes = len(compressor.compress(text))
    failure = rules.breach(len(text), compressed_bytes)
    if failure is None and bytes_by_failure[REPETITIVE] + bytes_by_failure[
        INCOMPRESSIBLE
    ] > rules.max_bad_share * len(text):
        failure = f"{max(REPETITIVE, INCOMPRESSIBLE, key=bytes_by_failure.__getitem__)}_chunks"
    return {
        "ratio": compressed_bytes / len(text),
        "repetitive_share": bytes_by_failure[REPETITIVE] / len(text),
        "incompressible_share": bytes_by_failure[INCOMPRESSIBLE] / len(text),
        "band_failure": failure,
    }
