"""Test quality metrics against a Python reference, and compression ratio bounds on synthetic low-quality text."""

import base64
from collections import Counter

from blotterlake.llm.jobs import quality_report
from blotterlake.llm.license_templates import NOTICES
from blotterlake.llm.quality_rules import QualityRules, assess_quality, drop_low_quality
from tests.compare import get_physical_plan, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_job_metrics_match_reference_on_full_texts(
    spark, random, sample_rows, corpus_dir
):
    fragments = [
        "a",
        "b",
        "é#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u2028",
        "<|>",
    ]
    rows = [
        *sample_rows,
        *((n, "".join(random.choices(fragments, k=n % 90))) for n in range(5000, 6500)),
    ]
    report = collect_dicts(quality_report(spark, corpus_dir(rows)))
    assert sort_rows(list(row.values())[:7] for row in report) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["band_failure"] is None)
        for row in report
    )


def test_compression_bounds_reject_low_quality_text_that_passes_word_rules(
    spark, random
):
    def generate_noise(n_lines: int) -> str:
        return base64.encodebytes(random.randbytes(57 * n_lines)).decode()

    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопщрстувшжыз")
    expected = {
        " ".join(
            f"https://shop.example/catalogue/item?number={n}" for n in range(300)
        ): "repetitive",
        generate_noise(100): "incompressible",
        f"{generate_text(random, 1000)} {'=-' * 2000} {generate_text(random, 200)}": "repetitive_chunks",
        f"{generate_text(random, 1500)} {generate_noise(70)}": "incompressible_chunks",
        " ".join(notice.text for notice in NOTICES[:3]): None,
        generate_text(random, 3000).translate(cyrillic): None,
        **{generate_text(random, n_words): None for n_words in (50, 200, 2000, 50_000)},
    }
    assessed_df = assess_quality(documents(spark, enumerate(expected)))
    actual = collect_sorted_tuples(
        assessed_df, "doc_id", "base_failed", "band_failure", "kept"
    )
    assert actual == [
        (n, False, failure, failure is None)
        for n, failure in enumerate(expected.values())
    ]


def test_compression_bounds_depend_on_text_length():
    rules = QualityRules()
    assert [rules.breach(size, size // 5) for size in (500, 50_000)] == [
        "repetitive",
        None,
    ]
    assert [rules.breach(size, size * 4 // 5) for size in (500, 50_000)] == [
        None,
        "incompressible",
    ]


def test_filtering_preserves_full_rows_and_duplicates_without_shuffle(
    spark, corpus_dir
):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, None, -8, -8, -8, -6)
    ]
    assert "Exchange" not in get_physical_plan(
        drop_low_quality(spark.read.parquet(corpus_dir(make_edge_case_rows())))
    )
