"""Test similarity sketch guarantees, and check near deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from blotterlake.llm import near_dedup
from blotterlake.llm.jobs import near_copy_components
from blotterlake.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from blotterlake.llm.similarity_sketch import EMPTY_BIN, band_keys, sketch_sets
from blotterlake.plain_sql import load_sql
from tests.compare import (
    assert_same_rows,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_random_words,
    min_id,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.running import LARGE_DATA_SETTINGS, settings


def sketch_pairs(
    n_pairs: int, n_shared: int, n_extra: int, sketch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sketch pairs of sets with ``n_shared`` common elements and ``n_extra`` elements only in the first set."""
    elements = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + n_extra), np.uint64
    )
    return tuple(
        sketch_sets(elements[:, :n].ravel(), np.arange(n_pairs + 1) * n, sketch_size)
        for n in (n_shared + n_extra, n_shared)
    )


def brute_force_components(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[n : n + width])
                for n in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared
            and labels[a] != labels[b]
            and 100 * n_shared
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {
        label: min_id(
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        )
        for label in set(labels)
    }
    return [
        (row[0], len(shingles), min_ids[label], row[0] == min_ids[label])
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_singleton_set_fills_all_bins_and_empty_set_fills_none():
    sketches = sketch_sets(
        np.arange(50, dtype=np.uint64), np.array([0, *range(51)]), 276
    )
    assert (sketches[0] == EMPTY_BIN).all() and (sketches[1:] != EMPTY_BIN).all()


@pytest.mark.parametrize("shared, own", [(1, 1), (4, 1), (80, 20), (600, 1400)])
def test_jaccard_estimate_is_as_accurate_as_independent_hashes(shared, own):
    similarity = shared / (shared + own)
    sketch_size = 128
    estimates = np.equal(*sketch_pairs(1000, shared, own, sketch_size)).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() < 1.1 * similarity * (1 - similarity) / sketch_size


def test_lsh_bands_collide_at_threshold_and_rarely_for_dissimilar_pairs():
    defaults = NearDedupSettings()

    def compute_collision_rate(n_shared: int, n_extra: int) -> float:
        left, right = sketch_pairs(
            3000, n_shared, n_extra, defaults.bands * defaults.band_rows
        )
        return (
            (
                band_keys(left, defaults.band_rows)
                == band_keys(right, defaults.band_rows)
            )
            .any(axis=1)
            .mean()
        )

    assert compute_collision_rate(4, 1) == compute_collision_rate(160, 40) == 1
    assert compute_collision_rate(40, 160) < 0.01


@pytest.mark.parametrize(
    "width, block_bytes, limits", [(5, 256 << 10, {}), (2, 12_000, LARGE_DATA_SETTINGS)]
)
def test_connected_components_match_brute_force(
    spark, random, width, block_bytes, limits
):
    base_text = generate_text(random, 40 * width)
    boilerplate = generate_text(random, 60)
    chain = [generate_text(random, 40 * width)]
    for _ in range(40):
        chain.append(replace_random_words(random, chain[-1], 3))
    outliers = [replace_random_words(random, base_text, 8) for _ in range(25)]
    threshold_words = [f"w{n}" for n in range(width + 9)]
    texts = [
        *(
            replace_random_words(random, base_text, random.randint(0, 6))
            for _ in range(150)
        ),
        *outliers,
        *(replace_random_words(random, outlier, 4) for outlier in outliers),
        *chain,
        *(
            f"{boilerplate} {generate_text(random, random.randint(4, 16))}"
            for _ in range(60)
        ),
        *(
            " ".join(threshold_words[: width + n_shingles - 1])
            for n_shingles in (10, 8, 6)
        ),
        *(generate_text(random, 50) for _ in range(40)),
        *(
            base_text.upper(),
            base_text.replace(" ", "\n "),
            "ONE",
            "one two",
            "two one",
            "É",
            "é",
        ),
    ]
    rows = [*enumerate(random.sample(texts, len(texts))), *make_edge_case_rows()]
    with settings(spark, limits):
        actual_df = find_near_duplicates(
            documents(spark, rows), NearDedupSettings(width, block_bytes=block_bytes)
        )
        assert collect_sorted_tuples(actual_df.drop("text_key")) == sort_rows(
            brute_force_components(rows, width)
        )


def test_prunes_candidates_sharing_a_passage_without_losing_edges(
    spark, random, monkeypatch
):
    passage = generate_text(random, 104)
    dissimilar_texts = [
        f"{passage} {generate_text(random, random.randint(26, 40))}" for _ in range(300)
    ]
    texts = [
        *dissimilar_texts,
        *(f"{text} more" for text in dissimilar_texts[:100]),
        *(
            f"{passage} {generate_text(random, random.randint(14, 25))}"
            for _ in range(300)
        ),
        # Two texts sharing the passage's 100 shingles match if they have at most 25 other shingles in total.
        *(f"{passage} {generate_text(random, n_words)}" for n_words in (11, 12, 13)),
    ]
    rows = list(enumerate(random.sample(texts, len(texts))))
    candidate_counts = []
    original_confirm = near_dedup._confirmed_links

    def confirm_and_count(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirm_and_count)
    actual_df = find_near_duplicates(
        documents(spark, rows), NearDedupSettings(block_bytes=8_000)
    )
    assert collect_sorted_tuples(actual_df.drop("text_key")) == sort_rows(
        brute_force_components(rows, 5)
    )
    assert sum(candidate_counts) < 40 * len(rows)


def test_deduplication_keeps_one_full_row_per_component(spark, random):
    text = generate_text(random, 30_000)
    unrelated_text = generate_text(random, 100)
    same_prefix_text = f"{text[: len(text) // 2]} {generate_text(random, 15_000)}"
    rows = [
        (3, replace_random_words(random, text, 200)),
        (2, text),
        (2, text),
        (None, text),
        (2, unrelated_text),
        (4, same_prefix_text),
    ]
    docs = documents(spark, [*rows, (5, None), (6, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, text), (2, unrelated_text), (4, same_prefix_text), (5, None), (6, "")]
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_files(sample_dir, load_sql("near_copy_components"))
    assert_same_rows(collect_dicts(near_copy_components(spark, sample_dir)), expected)
