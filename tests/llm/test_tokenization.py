"""Test the token automaton against a reference BPE merge, and full tokenizers against the ``tokenizers`` package."""

import json
import struct
from functools import reduce
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotterlake.llm.batches import lengths_to_offsets
from blotterlake.llm.jobs import token_round_trip
from blotterlake.llm.token_automaton import NO_STATE, START_STATE, TokenAutomaton
from blotterlake.llm.tokenization import BpeTokenizer, default_tokenizer_file
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301\u0327'.,!-<|>0917aeinstAZÉİΣßǅ漢한😀\ufffd\U0001e290",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(
    symbols: tuple[int, ...], merges: list[tuple[int, int, int]]
) -> list[int]:
    tokens = list(symbols)
    for left, right, merged in merges:
        for position in range(len(tokens)):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_reference_bpe_encodings(seed):
    random = Random(seed)
    merges = []
    vocab = [(0,), (1,)]
    while len(vocab) < 14:
        left, right = (min(random.choices(range(len(vocab)), k=2)) for _ in range(2))
        merges.append((left, right, len(vocab)))
        vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(len(vocab), [0, 1], merges)

    words = [word for length in range(11) for word in product((0, 1), repeat=length)]
    tokens, offsets = automaton.encode(
        np.array(sum(words, ())), lengths_to_offsets([len(word) for word in words])
    )
    assert [list(word_tokens) for word_tokens in np.split(tokens, offsets[1:-1])] == [
        reference_bpe_merge(word, merges) for word in words
    ]

    sequences = np.array(list(product(range(len(vocab)), repeat=3)))
    states = reduce(
        automaton.transition, sequences.T, np.full(len(sequences), START_STATE)
    )
    for tokens, state in zip(sequences.tolist(), states):
        word = tuple(symbol for token in tokens for symbol in vocab[token])
        assert (state != NO_STATE) == (reference_bpe_merge(word, merges) == tokens)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton.compile(4, [0, 1], [(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_tokenizers_package(spark, random, name):
    path = default_tokenizer_file().with_name(name)
    texts = [text for _, text in make_edge_case_rows()] + [
        "".join(random.choices(TEXT_FRAGMENTS, k=30)) for _ in range(2000)
    ]
    tokenizer = BpeTokenizer.load(path)
    reference = Tokenizer.from_file(str(path))

    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    )
    actual = collect_sorted_tuples(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids")))
    )
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [
        (n, pack_token_ids(ids), reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(expected)
    ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = default_tokenizer_file().with_name("byte_bpe_50k.json")
    ids = [72, 4_000_000_000, 127, 73]
    encoded_df = documents(
        spark, [(1, pack_token_ids(ids)), (2, None)], "doc_id bigint, ids binary"
    )
    decoded_df = encoded_df.select(
        "doc_id", BpeTokenizer.load(path).decode(F.col("ids"))
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, Tokenizer.from_file(str(path)).decode(ids)),
        (2, ""),
    ]


def test_rejects_tokenizer_whose_words_span_whitespace(tmp_path):
    definition = json.loads(default_tokenizer_file().read_text(encoding="utf-8")) | {
        "pre_tokenizer": None
    }
    (tmp_path / "whole.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="span white space"):
        BpeTokenizer.load(tmp_path / "whole.json")


def test_job_hashes_every_text_and_encodes_it_once(spark, sample_rows, corpus_dir):
    reference = Tokenizer.from_file(str(default_tokenizer_file()))
    expected = []
    for doc_id, text in sample_rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )

    report = token_round_trip(spark, corpus_dir(sample_rows))
    assert get_physical_plan(report).count(
        "sliced("
    ) == 1 and "Exchange" not in get_physical_plan(report)
    assert collect_sorted_tuples(report) == sort_rows(expected)
