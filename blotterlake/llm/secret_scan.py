"""Secret detection with regex patterns and character-level Markov models, using only native Spark expressions."""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.documents import document_text
from blotterlake.llm.expressions import large_literal, let, prefix_sums
from blotterlake.llm.sampling import uniform

# Flagged regardless of model score: assignments to credential-like names, access key ids and long hex strings.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
_MIN_ASSIGNED_CHARS = 6

KINDS = (*PATTERNS, "random")

# Character classes used in keys and identifiers.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128

# Tokens below this length are too short to classify, and are used as negative training examples.
_MIN_SECRET_CHARS = 16

# Mixture weights for character bigrams, character-class bigrams and the uniform distribution.
# Keys use more alphabets than any sample covers, so their model gives the uniform component half the weight.
_RANDOM_MIXTURE_WEIGHTS = (0.4, 0.1, 0.5)
_ORDINARY_MIXTURE_WEIGHTS = (0.75, 0.22, 0.03)

# At 0 both models are equally likely. This per-transition margin is a likelihood ratio of 20 at the minimum length.
MIN_RANDOMNESS = 0.2


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios, random versus ordinary strings, for every transition between ASCII characters."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretModel":
        """Train both Markov chains on the ``sample`` column, labelled by ``is_secret``. Null rows are ignored.

        Bigrams are counted in Spark; at most two counts per bigram of the alphabet are collected to the driver.
        """
        bigrams = F.regexp_extract_all("sample", F.lit(f"(?=({_TOKEN_CHAR}{{2}}))"))
        bigram_counts = (
            samples.select("is_secret", F.explode(bigrams).alias("pair"))
            .groupBy("is_secret", "pair")
            .count()
        )
        rows = bigram_counts.collect()
        random_probs = _transition_probabilities(
            {bigram: n for is_secret, bigram, n in rows if is_secret is True},
            _RANDOM_MIXTURE_WEIGHTS,
        )
        ordinary_probs = _transition_probabilities(
            {bigram: n for is_secret, bigram, n in rows if is_secret is False},
            _ORDINARY_MIXTURE_WEIGHTS,
        )
        all_bigrams = (
            chr(first) + chr(second)
            for first in range(_ASCII_SIZE)
            for second in range(_ASCII_SIZE)
        )
        return cls(
            tuple(
                math.log(random_probs.get(bigram, 1) / ordinary_probs.get(bigram, 1))
                for bigram in all_bigrams
            )
        )

    def randomness(self, token: Column) -> Column:
        """Return an ASCII token's mean log-likelihood ratio per transition. Positive means more likely random."""
        log_ratios = large_literal(self.log_ratios, "array<double>")

        def mean_log_ratio(char_codes: Column) -> Column:
            def add_transition(acc: Column, index: Column) -> Column:
                return acc + F.get(
                    log_ratios,
                    F.get(char_codes, index - 1) * _ASCII_SIZE
                    + F.get(char_codes, index),
                )

            n_transitions = F.size(char_codes) - 1
            return F.try_divide(
                F.aggregate(
                    F.sequence(F.lit(1), n_transitions), F.lit(0.0), add_transition
                ),
                n_transitions,
            )

        return let(
            F.transform(F.split(token, ""), lambda character: F.ascii(character)),
            mean_log_ratio,
        )


def sample_labelled_tokens(docs: DataFrame, sample_documents: int = 5_000) -> DataFrame:
    """Build weakly labelled training data from about ``sample_documents`` random documents of an unlabelled corpus.

    Pattern matches are labelled secret. The remaining tokens that are too short to be secrets are labelled
    ordinary, so no token that the models will score leaks into the negative examples. Prose has few
    identifiers, so each ordinary token is augmented with doubled snake-case and camel-case variants.
    """
    sampled_docs = docs.filter(
        uniform("secrets", 0) < sample_documents / max(docs.count(), 1)
    )
    text = document_text()
    capture_groups = {
        pattern: int(kind == "assign") for kind, pattern in PATTERNS.items()
    }
    secrets = F.concat(
        *(
            F.regexp_extract_all(text, F.lit(pattern), group)
            for pattern, group in capture_groups.items()
        )
    )
    remaining_text = F.regexp_replace(
        text, "|".join([*PATTERNS.values(), _token_pattern(_MIN_SECRET_CHARS)]), " "
    )
    ordinary_tokens = F.regexp_extract_all(remaining_text, F.lit(_token_pattern(3)), 0)
    by_label = sampled_docs.select(
        F.posexplode(F.array(ordinary_tokens, secrets)).alias("label", "samples")
    )
    labelled_tokens = by_label.select(
        F.explode("samples").alias("sample"), (F.col("label") == 1).alias("is_secret")
    ).distinct()
    variants = F.when(F.col("is_secret"), F.array("sample")).otherwise(
        _identifier_variants(F.col("sample"))
    )
    return labelled_tokens.select(F.explode(variants).alias("sample"), "is_secret")


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_randomness: float = MIN_RANDOMNESS
) -> DataFrame:
    """Find the secrets in each full text, in one pass without a shuffle.

    Each kind is matched independently, leftmost first and without overlaps, so spans of different kinds may
    overlap. ``random`` spans are tokens of 16 or more characters that score at least ``min_randomness``. A null
    or empty text has no spans. Rows are scanned independently, so null and duplicate ids do not matter. Other
    columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id`` and ``spans``. Spans are sorted by start, then in ``KINDS`` order.
        Each has a ``kind`` and zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, PATTERNS["assign"], 1))
            >= _MIN_ASSIGNED_CHARS
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    patterns = PATTERNS | {"random": _token_pattern(_MIN_SECRET_CHARS)}
    predicates = {
        "assign": has_long_value,
        "random": lambda token: model.randomness(token) >= min_randomness,
    }
    spans = (
        _find_match_spans(document_text(), patterns[kind], predicates.get(kind), rank)
        for rank, kind in enumerate(KINDS)
    )
    return docs.select(
        "doc_id", F.transform(F.sort_array(F.concat(*spans)), label_span).alias("spans")
    )


def _identifier_variants(word: Column) -> Column:
    """Return the variants ``word``, ``word_word``, ``WORD_WORD`` and ``wordWord``."""
    snake_case = F.concat_ws("_", word, word)
    return F.array(
        word, snake_case, F.upper(snake_case), F.concat(word, F.initcap(word))
    )


def _token_pattern(min_chars: int) -> str:
    return f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_chars},}}"


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None, rank: int
) -> Column:
    """Return the spans of the matches that satisfy ``predicate``.

    Offsets are prefix sums of the lengths of the matches and the gaps before them.
    """

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"),
            (predicate(match) if predicate else F.lit(True)).alias("passes"),
        )

    def to_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - match.length).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
        )
        return F.when(match.passes, span)

    def build_spans(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + match.length,
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_sums(segment_lengths), to_span)
        )
        return F.when(F.exists(matches, lambda match: match.passes), spans).otherwise(
            F.array()
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        build_spans,
    )


def _transition_probabilities(
    bigram_counts: Mapping[str, int], weights: tuple[float, float, float]
) -> dict[str, float]:
    """Estimate the smoothed transition probability ``P(second | first)`` for every bigram of the alphabet."""
    char_to_class = {
        character: char_class
        for char_class in _CHAR_CLASSES
        for character in char_class
    }
    totals, class_bigram_counts = Counter(), Counter()
    for (first, second), count in bigram_counts.items():
        totals.update({first: count, char_to_class[first]: count})
        class_bigram_counts[char_to_class[first], char_to_class[second]] += count

    alphabet_size, probabilities = len(_ALPHABET), {}
    for first in _ALPHABET:
        for second in _ALPHABET:
            first_class = char_to_class[first]
            second_class = char_to_class[second]
            class_prob = (
                class_bigram_counts[first_class, second_class] / len(second_class) + 1
            ) / (totals[first_class] + alphabet_size)
            char_prob = (
                bigram_counts.get(first + second, 0) + alphabet_size * class_prob
            ) / (totals[first] + alphabet_size)
            probabilities[first + second] = (
                weights[0] * char_prob
                + weights[1] * class_prob
                + weights[2] / alphabet_size
            )
    return probabilities
