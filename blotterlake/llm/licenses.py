"""Detect license statements using diagonal voting.

A k-gram at word ``i`` of a text that also occurs at word ``j`` of a template is a vote for the *diagonal*
``i - j``. An exact match puts all its votes on one diagonal, and each insertion or deletion shifts later votes
by one. Neighbouring diagonals are therefore merged, and spans with enough votes are verified by word alignment.
An edit affects at most k k-grams, which gives a lower bound on a match's votes and rules out false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from blotterlake.llm.batches import (
    apply_in_slices,
    flatten_to_bytes,
    lengths_to_offsets,
)
from blotterlake.llm.documents import (
    DOCUMENT_KEY,
    build_document_lookup,
    document_text,
    document_key_columns,
    join_texts,
)
from blotterlake.llm.license_templates import TEMPLATES, LicenseTemplate
from blotterlake.llm.words import BY_PUNCTUATION, Words, bounds_to_text_indices
from blotterlake.operators.frames import create_local_df
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.int64())
            for name in ("first_word", "end_word", "start", "end", "template")
        ]
        + [("label", pa.string()), ("score", pa.float64())]
    )
)


class _TemplateMatch(NamedTuple):
    first_word: int
    end_word: int
    template: int
    edits: int


class _TemplateCatalog:
    """Tokenized templates with their word counts (``lengths``) and maximum edit distances (``edits``)."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self.labels = [template.label for template in templates]
        self.words = _split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.lengths = np.diff(self.words.bounds)
        self.edits = (
            self.lengths * [template.edit_percent for template in templates] // 100
        )

    def label_and_score(self, template_id: int, edits: int) -> tuple[str, float]:
        """Return the license label and similarity score for a match with the given edit distance."""
        return self.labels[template_id], 1 - edits / self.lengths[template_id]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Find all license template matches in the full text of each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. All exact phrase
    matches are reported. When fuzzy notice matches overlap, such as two versions of one license, the best match
    is reported, with ties broken by template order. Null or empty texts have no words and no matches. Ids may be
    null, and duplicate rows get the same result. Other columns are ignored; empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``n_words`` and ``matches`` in text order. Each match has
        word offsets (``first_word``, ``end_word``) and code point offsets (``start``, ``end``), both zero-based and
        end-exclusive, a ``template`` index, a ``label``, and a ``score`` of 1 minus the normalised edit distance.

    Raises:
        ValueError: If a template allows so many edits that a match might contain none of its k-grams.
    """
    catalogue = _TemplateCatalog(templates)
    ngram_index = _build_ngram_index(docs.sparkSession, catalogue, gram_words)
    rolling_hashes = apply_in_slices(
        partial(_compute_rolling_hashes, gram_words),
        document_text(),
        "n_words bigint, grams array<bigint>",
    )
    ngrams_df = docs.select(*document_key_columns(), rolling_hashes.alias("rolled"))
    ngrams_df = ngrams_df.select(
        *DOCUMENT_KEY,
        "rolled.n_words",
        F.posexplode_outer("rolled.grams").alias("position", "gram"),
    )

    # Keep each row's first k-gram even if it has no index hit, so the same pass also provides the word counts.
    is_first_ngram = F.coalesce("position", F.lit(0)) == 0
    hits_df = materialise_to_parquet(
        ngram_index.join(ngrams_df)
        .where(F.isnotnull("places") | is_first_ngram)
        .drop("gram")
    )

    matches_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    verified_matches = apply_in_slices(
        partial(_verify_spans, catalogue), F.struct("text", "spans"), matches_type
    )
    matches_df = join_texts(_find_candidate_spans(hits_df), docs).select(
        *DOCUMENT_KEY, verified_matches.alias("matches")
    )
    rows = build_document_lookup(matches_df.dropDuplicates(list(DOCUMENT_KEY))).join(
        hits_df.where(is_first_ngram).select(*DOCUMENT_KEY, "n_words")
    )
    return rows.withColumn(
        "matches", F.coalesce("matches", F.array().cast(matches_type))
    )


def _build_ngram_index(
    spark: SparkSession, catalogue: _TemplateCatalog, gram_words: int
) -> Lookup:
    """Build an inverted index from each k-gram hash (``gram``) to its template occurrences (``places``)."""
    min_votes = catalogue.lengths - gram_words + 1 - gram_words * catalogue.edits
    if (min_votes < 1).any():
        raise ValueError(
            f"A template of {catalogue.labels[min_votes.argmin()]} is too short for its edits."
        )
    ngrams = catalogue.words.windows(gram_words)
    postings = {}
    for ngram_hash, template_id, first_word in zip(
        ngrams.hashes().view(np.int64),
        bounds_to_text_indices(ngrams.bounds),
        ngrams.firsts,
    ):
        limits = (
            catalogue.lengths[template_id],
            catalogue.edits[template_id],
            min_votes[template_id],
        )
        postings.setdefault(ngram_hash, []).append(
            (template_id, first_word - catalogue.words.bounds[template_id], *limits)
        )
    schema = "gram bigint, places array<struct<template int, offset int, length int, edits int, least_votes int>>"
    return Lookup(create_local_df(spark, postings.items(), schema), ["gram"])


def _find_candidate_spans(hits_df: DataFrame) -> DataFrame:
    """Return each document's word ``spans`` that have enough votes to be a possible template match."""
    group_cols = [*DOCUMENT_KEY, "template", "length", "edits", "least_votes"]
    votes_df = hits_df.select(*DOCUMENT_KEY, "position", F.inline("places")).withColumn(
        "diagonal", F.expr("position - offset")
    )
    diagonals_df = votes_df.groupBy(*group_cols, "diagonal").agg(
        F.collect_set("offset").alias("offsets")
    )

    diagonal_window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("edits")
    bands = diagonals_df.repartition(*DOCUMENT_KEY).withColumn(
        "is_apart", starts_new_band
    )
    bands = bands.withColumn(
        "band", F.count_if("is_apart").over(diagonal_window)
    ).groupBy(*group_cols, "band")
    spans_df = bands.agg(
        F.expr("size(array_distinct(flatten(collect_set(offsets)))) AS votes"),
        F.expr("greatest(min(diagonal) - edits, 0) AS first_word"),
        F.expr("max(diagonal) + length + edits AS end_word"),
    )
    spans_agg = F.collect_list(F.struct("template", "first_word", "end_word")).alias(
        "spans"
    )
    return spans_df.where("votes >= least_votes").groupBy(*DOCUMENT_KEY).agg(spans_agg)


def _split_words(texts: pa.Array) -> Words:
    return Words.of(texts, BY_PUNCTUATION, lower=True)


def _compute_rolling_hashes(gram_words: int, texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    ngrams = words.windows(gram_words)
    hashes = pa.ListArray.from_arrays(ngrams.bounds, ngrams.hashes().view(np.int64))
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), hashes], ["n_words", "grams"]
    )


def _verify_spans(catalogue: _TemplateCatalog, rows: pa.Array) -> pa.Array:
    words, (data, offsets) = _split_words(rows.field("text")), flatten_to_bytes(
        rows.field("text")
    )
    code_point_offsets = lengths_to_offsets(
        np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    )
    template_to_text_codes = (
        pc.index_in(catalogue.words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    encoded_templates = np.split(
        template_to_text_codes[catalogue.words.codes], catalogue.words.bounds[1:-1]
    )

    def find_row_matches(row_index: int, spans: list[dict]) -> list[tuple]:
        row_slice = slice(words.bounds[row_index], words.bounds[row_index + 1])
        matches = set()
        for template_id, first_word, end_word in (span.values() for span in spans):
            alignments = _find_alignments(
                encoded_templates[template_id],
                words.codes[row_slice][first_word:end_word],
                catalogue.edits[template_id],
            )
            matches.update(
                _TemplateMatch(
                    first_word + start, first_word + stop, template_id, edits
                )
                for start, stop, edits in alignments
            )

        starts, ends = (
            code_point_offsets[byte_offsets[row_slice]]
            - code_point_offsets[offsets[row_index]]
            for byte_offsets in (words.starts, words.ends)
        )
        return [
            (
                first_word,
                end_word,
                starts[first_word],
                ends[end_word - 1],
                template_id,
                *catalogue.label_and_score(template_id, edits),
            )
            for first_word, end_word, template_id, edits in sorted(
                _select_best_matches(matches, catalogue, len(starts))
            )
        ]

    return pa.array(
        [
            find_row_matches(row_index, spans)
            for row_index, spans in enumerate(rows.field("spans").to_pylist())
        ],
        _MATCHES_TYPE,
    )


def _find_alignments(
    template_words: np.ndarray, text_words: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Return (start, end, edit distance) for the best alignment at each end position, if within ``max_edits``.

    Each cell of the edit distance table packs ``edits * edit_cost + start``, so the minimum also tracks the start.
    """
    edit_cost = len(text_words) + 1
    costs = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in template_words:
        next_costs = costs + edit_cost
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + edit_cost * (text_words != word)
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    ends = np.flatnonzero(costs // edit_cost <= max_edits)
    return zip(costs[ends] % edit_cost, ends, costs[ends] // edit_cost)


def _select_best_matches(
    matches: set[_TemplateMatch], catalogue: _TemplateCatalog, n_words: int
) -> Iterator[_TemplateMatch]:
    """Yield all exact phrase matches, and each notice match at most half covered by better selected notices."""

    def rank_key(match: _TemplateMatch) -> tuple:
        return (
            2 * match.edits - catalogue.lengths[match.template],
            match.template,
            match,
        )

    is_covered = np.zeros(n_words, bool)
    for match in sorted(matches, key=rank_key):
        span_coverage = is_covered[match.first_word : match.end_word]
        if catalogue.edits[match.template] == 0:
            yield match
        elif span_coverage.mean() <= 0.5:
            span_coverage[:] = True
            yield match
