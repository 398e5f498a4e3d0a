"""Test secret patterns against Python's ``re`` and the models on held-out tokens. All credentials are synthetic."""

import re
import string
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from blotterlake.llm.jobs import secret_report
from blotterlake.llm.secret_scan import (
    MIN_RANDOMNESS,
    SecretModel,
    sample_labelled_tokens,
    scan_secrets,
)
from blotterlake.operators.frames import create_local_df
from blotterlake.sources.landed import read_with_inferred_schema
from tests.compare import collect_dicts
from tests.llm.corpora import documents, sort_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
ALPHABETS = [
    string.ascii_letters + string.digits,
    "0123456789abcdef",
    string.ascii_uppercase + "234567",
]
NAME_PARTS = "account buffer client config connection default handler index manager request result service".split()


def reference_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        doc_id,
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        sha256(serialised.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def corpus_model(spark, sample_dir):
    return SecretModel.fit(
        sample_labelled_tokens(
            read_with_inferred_schema(spark, sample_dir, "documents")
        )
    )


def test_job_reports_every_pattern_match_with_code_point_offsets(
    spark, random, sample_rows, corpus_dir
):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é",
        "😀",
        "\n",
        "x",
    ]
    texts = [
        *(
            "".join(
                random.choices([*fragments, "AKIA", "A1B2C3D4", "0a1b2c3d4e5f"], k=60)
            )
            for _ in range(500)
        ),
        "token=token =abcdefg",
        f"apikey={'a' * 24}",
        "é secret: 'abcdef' " * 20_000,
    ]
    rows = [*sample_rows, *enumerate(texts, 5000)]
    report = collect_dicts(secret_report(spark, corpus_dir(rows)))
    assert sort_rows(list(row.values())[:5] for row in report) == sort_rows(
        reference_secret_scan(*row) for row in rows
    )
    for row in report:
        pattern_spans = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("random:")
        )
        assert sha256(pattern_spans.encode()).hexdigest() == row["base_sha256"]


def test_model_distinguishes_held_out_keys_from_identifiers(spark, random):
    def make_samples(name_parts: list[str]):
        keys = [
            "".join(random.choices(random.choice(ALPHABETS), k=random.randint(20, 40)))
            for _ in range(600)
        ]
        names = [random.choices(name_parts, k=3) for _ in range(200)]
        styles = (
            "_".join,
            lambda name: "_".join(name).upper(),
            lambda name: "".join(map(str.title, name)),
        )
        rows = [(key, True) for key in keys] + [
            (style(name), False) for name in names for style in styles
        ]
        return create_local_df(spark, rows, "sample string, is_secret boolean")

    incomplete_df = create_local_df(
        spark, [(None, True), ("abc", None)], "sample string, is_secret boolean"
    )
    model = SecretModel.fit(make_samples(NAME_PARTS[::2]).union(incomplete_df))
    is_flagged = (model.randomness(F.col("sample")) >= MIN_RANDOMNESS).cast("int")
    flag_rates = dict(
        make_samples(NAME_PARTS[1::2])
        .groupBy("is_secret")
        .agg(F.avg(is_flagged))
        .collect()
    )
    assert flag_rates[True] > 0.95 and flag_rates[False] < 0.02


def test_corpus_model_detects_keys_missed_by_patterns(spark, random, corpus_model):
    keys = ["".join(random.choices(ALPHABETS[0], k=32)) for _ in range(200)]
    benign_text = "internationalization getUserAccountSettings max_connection_count docs/getting-started/install"
    docs = documents(
        spark, [*((n, f"é😀 {benign_text}: {key}.") for n, key in enumerate(keys))]
    )
    spans = [
        [tuple(span) for span in row.spans]
        for row in scan_secrets(docs, corpus_model).collect()
    ]
    start = len(f"é😀 {benign_text}: ")
    assert spans.count([("random", start, start + 32)]) >= 196 and all(
        len(doc_spans) <= 1 for doc_spans in spans
    )


def test_model_trained_on_prose_does_not_flag_code_identifiers(spark, corpus_model):
    styles = (
        "_".join,
        lambda name: "_".join(name).upper(),
        lambda name: "".join(map(str.title, name)),
    )
    names = list(permutations(NAME_PARTS, 3))
    docs = documents(spark, enumerate(" ".join(map(style, names)) for style in styles))
    assert [
        len(row.spans)
        for row in scan_secrets(docs, corpus_model).orderBy("doc_id").collect()
    ] == [0, 0, 0]


def test_model_does_not_flag_clean_prose(spark, large_dir, corpus_model):
    scanned_df = scan_secrets(
        read_with_inferred_schema(spark, large_dir, "documents"), corpus_model
    )
    kinds = [
        {span.kind for span in row.spans} for row in scanned_df.collect() if row.spans
    ]
    assert kinds and {"random"} not in kinds
    assert sum("random" in doc_kinds for doc_kinds in kinds) > 0.8 * len(kinds)
