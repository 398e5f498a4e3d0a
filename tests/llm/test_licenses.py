"""Test license scanning against a reference phrase search and on reworded notices."""

import re

import pytest

from blotterlake.llm.jobs import license_report
from blotterlake.llm.license_templates import NOTICES, LicenseTemplate
from blotterlake.llm.licenses import scan_licenses
from tests.compare import collect_dicts
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = (
        (start, " ".join(words[start : start + n]))
        for n in (3, 4)
        for start in range(len(words) - n + 1)
    )
    label_by_position = {
        start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES
    }
    labels = ",".join(sorted(set(label_by_position.values())))
    return (
        doc_id,
        len(words),
        len(label_by_position),
        min(label_by_position, default=None),
        max(label_by_position, default=None),
        labels,
    )


def collect_matches(spark, texts: list[str], **options) -> list[list]:
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_job_finds_every_core_phrase_occurrence(spark, random, sample_rows, corpus_dir):
    texts = [
        "cc by nc CC-BY-NC cc_by_nc cc by",
        "under the mit licensed; under the new MIT license; under the\u00a0mit license; apache license version 20",
        "é😀 UNDER\nthe 'MIT' license. Apache License, Version 2.0",
        f"{generate_text(random, 200_000)} cc by nc",
    ]
    rows = [*sample_rows, *enumerate(texts, 5000), (None, texts[0]), (5000, texts[0])]
    report = collect_dicts(license_report(spark, corpus_dir(rows)))
    assert sort_rows(list(row.values())[:6] for row in report) == sort_rows(
        reference_license_scan(*row) for row in rows
    )

    for row in report:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0.8 <= row["score"] <= 1) if row["labels"] else row["score"] == 0
    assert {"gpl-3", "all-rights-reserved"} <= {row["labels"] for row in report}


def test_adjacent_diagonal_votes_merge_into_one_verified_span(spark, random):
    words = [f"w{n}" for n in range(40)]
    reworded = " ".join(
        [*words[:9], "added", "twice", *words[9:18], *words[19:28], "more", *words[28:]]
    )
    texts = [
        f"é😀 {reworded}, {generate_text(random, 9)}",
        " ".join(words * 2),
        replace_random_words(random, " ".join(words), 8),
        replace_random_words(random, " ".join(words), 9),
        " ".join(words[20:] + words[:20]),
    ]
    actual = collect_matches(
        spark,
        texts,
        templates=[LicenseTemplate("own", " ".join(words), edit_percent=20)],
    )
    assert [[match.score for match in matches] for matches in actual] == [
        [0.9],
        [1, 1],
        [0.8],
        [],
        [],
    ]
    assert texts[0][actual[0][0].start : actual[0][0].end] == reworded


def test_distinguishes_similar_notices(spark, random):
    texts = [
        f"{generate_text(random, 30)} {notice.text.replace(' to ', ' unto ', 1)} {generate_text(random, 9)}"
        for notice in NOTICES
    ]
    actual = collect_matches(spark, texts)
    assert [{match.label for match in matches} for matches in actual] == [
        {notice.label} for notice in NOTICES
    ]


def test_rejects_template_too_short_for_diagonal_voting(spark):
    with pytest.raises(ValueError, match="too short"):
        collect_matches(
            spark,
            [],
            templates=[
                LicenseTemplate("own", "five words are too few", edit_percent=20)
            ],
        )
