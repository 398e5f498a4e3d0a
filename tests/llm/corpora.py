"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.operators.frames import create_local_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu tion ing er an".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "assessment bucket budget component_id copies count digest fingerprint host json keep_id kept key kind matches"
    " n_words node path position row size spans target text_key token_ids verdict weight"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows with null, empty, very long, duplicate or non-ASCII values. IDs are negative or null."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 200_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "one"),
        (-5, "Ünïcödé\u00a0İstanbul ΟΔΟΣ 漢字\u2003😀 e\u0301 \x00\x1c\x85 end\r\n"),
        (-6, long_text),
        (-7, "x" * 50_000),
        (-8, duplicate_text),
        (-8, duplicate_text),
        (-8, generate_text(rng, 80)),
        (None, duplicate_text),
        (None, generate_text(rng, 80)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def min_id(doc_ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
