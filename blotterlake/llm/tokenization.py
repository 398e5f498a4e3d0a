"""Byte-pair encoding (BPE) and decoding of text columns using a tokenization automaton.

Token ids are *packed* into a binary of little-endian uint32 values, the format that training loaders memory-map.
"""

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotterlake.llm.batches import (
    apply_in_slices,
    split_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
)
from blotterlake.llm.token_automaton import NO_STATE, TokenAutomaton
from blotterlake.llm.words import BY_WHITE_SPACE

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Bytes that may start a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# Surrogates never occur in valid text, so each special token is represented as a single-surrogate word.
_SPECIAL_CODE_POINTS = range(0xD800, 0xE000)

# A tokenizer must split this text into the same words whether it is given whole or in chunks.
_SPLITTING_PROBE = "It's  a\ttest.\n\nOf 12 345 (new)\r\n  words, é \u0301x\n"

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 64


def default_tokenizer_file() -> Path:
    """Return the path of the default tokenizer file, located via the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class WordSplitter:
    """The normalisation and pre-tokenization rules of a tokenizer file, without its merges.

    The ``tokenizers`` package applies the rules, because they depend on its Unicode tables.
    """

    rules: str
    special_words: dict[str, str]

    @classmethod
    def of(cls, config: dict) -> "WordSplitter":
        """Build a splitter from a parsed tokenizer file."""
        rules = {step: config.get(step) for step in ("normalizer", "pre_tokenizer")}
        added_tokens = enumerate(config["added_tokens"], _SPECIAL_CODE_POINTS.start)
        special_words = {
            token["content"]: chr(code_point) for code_point, token in added_tokens
        }
        return cls(
            json.dumps(rules | {"model": {"type": "BPE", "vocab": {}, "merges": []}}),
            special_words,
        )

    def split(self, texts: Iterable[str]) -> tuple[list[str], list[int]]:
        """Split texts into words in the vocabulary's alphabet. Return the words and per-text offsets into them."""
        tokenizer = tokenizers.Tokenizer.from_str(self.rules)
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = (
            tokenizer.pre_tokenizer or tokenizers.pre_tokenizers.Sequence([])
        ).pre_tokenize_str
        longest_first = sorted(self.special_words, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        words, bounds = [], [0]
        for text in texts:
            for part in split_on_special_tokens(text):
                if part in self.special_words:
                    words.append(self.special_words[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalise(part))]
            bounds.append(len(words))
        return words, bounds


@dataclass(frozen=True)
class BpeTokenizer:
    """A BPE tokenizer compiled once on the driver. Its lookup tables (about 10 MB) are serialised with the tasks.

    Encoding and decoding are row-wise and need no shuffle, so duplicate rows give duplicate results,
    empty input gives empty output, and no other column is read.

    Attributes:
        automaton: The compiled merge rules.
        splitter: The pre-tokenizer that splits text into words.
        symbols: Token id by code point: row 0 for non-final characters, and row 1 for word-final ones.
        labels: The decoded bytes (arc label) of each token id; null for an unused id.
        separator: The bytes inserted between labels when decoding.
    """

    automaton: TokenAutomaton
    splitter: WordSplitter
    symbols: np.ndarray
    labels: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> "BpeTokenizer":
        """Load and compile a ``tokenizers`` JSON file. Only the driver needs access to the file.

        Raises:
            ValueError: If the file is not plain BPE over whitespace-delimited words.
        """
        config = json.loads(
            Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        )
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        splitter = WordSplitter.of(config)
        special_symbols = {
            splitter.special_words[text] + suffix: token_id
            for text, token_id in special_tokens.items()
        }
        symbols = _build_symbol_table(vocab | special_symbols, suffix)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        labels = _build_arc_labels(
            vocab | special_tokens, byte_level=bool(config["decoder"])
        )
        automaton = TokenAutomaton.compile(
            len(labels), np.unique(symbols[symbols != NO_STATE]).tolist(), merges
        )
        return cls(
            automaton, splitter, symbols, labels, b"" if config["decoder"] else b" "
        )

    def encode(self, text: Column) -> Column:
        """Encode text as packed ids without truncating or adding special tokens. Null or empty text gives no ids."""
        return apply_in_slices(
            partial(_encode_texts, self, {}), _to_valid_utf8(text), "binary"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode packed ids to text. Null gives an empty string, and unknown ids are skipped."""
        decode_batch = partial(_emit_labels, self.labels, self.separator)
        return _to_valid_utf8(
            apply_in_slices(decode_batch, F.coalesce(token_ids, F.lit(b"")), "binary")
        )

    def round_trip(self, text: Column) -> tuple[Column, Column]:
        """Return the encoded ids and their decoded text, using one Python worker per task instead of two."""

        def encode_and_decode(remembered: dict, texts: pa.Array) -> pa.Array:
            ids = _encode_texts(self, remembered, texts)
            return pa.StructArray.from_arrays(
                [ids, _emit_labels(self.labels, self.separator, ids)],
                ["ids", "decoded"],
            )

        result = apply_in_slices(
            partial(encode_and_decode, {}),
            _to_valid_utf8(text),
            "ids binary, decoded binary",
        )
        return result["ids"], _to_valid_utf8(result["decoded"])

    def encode_chunks(self, chunks: Iterable[bytes]) -> pa.Array:
        """Encode each text chunk as packed ids. Out-of-vocabulary characters are dropped."""
        words, chunk_bounds = self.splitter.split(map(bytes.decode, chunks))
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        word_bounds = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        is_word_end = np.bincount(word_bounds)[1:].clip(max=1)
        symbols = self.symbols[
            is_word_end, code_points.clip(max=self.symbols.shape[1] - 1)
        ]
        is_known = symbols != NO_STATE
        tokens, token_bounds = self.automaton.encode(
            symbols[is_known], lengths_to_offsets(is_known)[word_bounds]
        )
        return split_bytes(
            tokens.astype("<u4").tobytes(), 4 * token_bounds[chunk_bounds]
        )


def token_count(token_ids: Column) -> Column:
    """Return the number of packed token ids."""
    return (F.octet_length(token_ids) / 4).cast("bigint")


def _to_valid_utf8(value: Column) -> Column:
    """Cast to valid UTF-8, replacing invalid sequences with U+FFFD and null with an empty string."""
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def _split_into_chunks(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last whitespace character preceding a word. Return the chunks and per-text offsets."""
    data, offsets = flatten_to_bytes(texts)
    excluded_bytes = _WHITESPACE_LEAD_BYTES + bytes(
        token.encode()[0] for token in special_tokens
    )
    starts_word = np.frombuffer(
        data.translate(bytes(byte not in excluded_bytes for byte in range(256))), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        ~np.frombuffer(data.translate(BY_WHITE_SPACE), bool)[:-1] & starts_word[1:]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return split_bytes(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def _encode_texts(
    tokenizer: BpeTokenizer, remembered: dict[bytes, bytes], texts: pa.Array
) -> pa.Array:
    """Encode texts using a per-task chunk cache. It keeps the first chunks seen, which tend to be the most frequent."""
    chunks, bounds = _split_into_chunks(texts, tokenizer.splitter.special_words)
    chunks = chunks.dictionary_encode()
    unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    encoded = np.fromiter(
        map(remembered.get, unique_chunks), object, len(unique_chunks)
    )
    is_cache_miss = np.equal(encoded, None)
    encoded[is_cache_miss] = tokenizer.encode_chunks(
        unique_chunks[is_cache_miss]
    ).to_numpy(zero_copy_only=False)
    if len(remembered) < _MAX_CACHED_CHUNKS:
        is_cache_miss &= (
            pc.binary_length(chunks.dictionary).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        )
        remembered.update(zip(unique_chunks[is_cache_miss], encoded[is_cache_miss]))

    packed, offsets = flatten_to_bytes(
        pa.array(encoded, pa.large_binary()).take(chunks.indices)
    )
    return split_bytes(packed, offsets[bounds]).cast(pa.binary())


def _emit_labels(labels: pa.Array, separator: bytes, token_ids: pa.Array) -> pa.Array:
    packed, offsets = flatten_to_bytes(token_ids)
    ids = np.frombuffer(packed, "<u4")
    bounds = offsets // 4
    decoded = labels.take(pa.array(ids, mask=ids >= len(labels)))
    if decoded.null_count:
        bounds = lengths_to_offsets(decoded.is_valid().to_numpy(zero_copy_only=False))[
            bounds
        ]
        decoded = decoded.drop_null()
    return pc.binary_join(pa.ListArray.from_arrays(bounds, decoded), separator)


def _build_symbol_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to single-character token ids. The last column covers all higher code points."""
    char_tokens = {
        token: token_id
        for token, token_id in vocab.items()
        if token[1:] in ("", suffix)
    }
    table = np.full(
        (2, max(ord(token[0]) for token in char_tokens) + 2), NO_STATE, np.int32
    )
    for token, token_id in char_tokens.items():
        table[[token[1:] == "", token[1:] == suffix], ord(token[0])] = token_id
    return table


def _build_arc_labels(vocab: dict[str, int], byte_level: bool) -> pa.Array:
    # A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points from U+0100 up.
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = [byte for byte in range(0x100) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }

    labels = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_encoded = byte_level and all(
            character in char_to_byte for character in token
        )
        labels[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(labels, pa.binary())


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token.get(option) for token in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if any(re.search(r"\s", token["content"]) for token in added_tokens):
        unsupported.append("white space in added tokens")
    if len(added_tokens) > len(_SPECIAL_CODE_POINTS):
        unsupported.append(f"more than {len(_SPECIAL_CODE_POINTS)} added tokens")

    splitter, (chunks, _) = WordSplitter.of(config), _split_into_chunks(
        pa.array([_SPLITTING_PROBE]), []
    )
    if (
        splitter.split(map(bytes.decode, chunks.to_pylist()))[0]
        != splitter.split([_SPLITTING_PROBE])[0]
    ):
        unsupported.append("words that span white space")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what the automaton does not support: {', '.join(unsupported)}."
        )
