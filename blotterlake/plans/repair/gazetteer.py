"""Resolve abbreviated, misspelt and annotated city and street names to a gazetteer of canonical places."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import most_frequent
from blotterlake.functions.geo import great_circle_m, is_located
from blotterlake.functions.text import has_valid_names, normalize_text
from blotterlake.operators.edit_distance import find_similar_names
from blotterlake.operators.frames import evaluate_once
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.repair.spellings import MAX_TYPO_EDITS
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from blotterlake.plans.spatial.outliers import compute_median_positions
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace

# Common Brazilian abbreviations of the first word of a street or place name.
STREET_ABBREVIATIONS = {
    "AL": "ALAMEDA",
    "AV": "AVENIDA",
    "EST": "ESTRADA",
    "ESTR": "ESTRADA",
    "LGO": "LARGO",
    "PC": "PRACA",
    "PCA": "PRACA",
    "R": "RUA",
    "ROD": "RODOVIA",
    "TRAV": "TRAVESSA",
    "TV": "TRAVESSA",
    "VD": "VIADUTO",
}
PLACE_ABBREVIATIONS = {
    "JD": "JARDIM",
    "PQ": "PARQUE",
    "RIB": "RIBEIRAO",
    "STA": "SANTA",
    "STO": "SANTO",
    "VL": "VILA",
}

# A typo is corrected only if the target is at least this many times as frequent and its offences are within this distance.
MIN_FREQUENCY_RATIO = 2
SAME_CITY_METRES = 30_000
SAME_STREET_METRES = 1_500

# Matches a suffix that may be directions, such as ", EM FRENTE AO BAR", but could also be part of the name.
_SUFFIX_PATTERN = r"(?s)(?<=\S)(?: ?[,;(]| - ).*"

_SPELLING_KEY = ["cidade", "logradouro"]


def expand_abbreviation(name: Column, abbreviations: Mapping[str, str]) -> Column:
    """Expand an abbreviated first word. The name must already be normalized."""
    pattern = rf"^({'|'.join(abbreviations)})(?:\. ?| )(?=\S)"
    expansion_map = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )
    first_word = expansion_map[F.regexp_extract(name, pattern, 1)]
    return F.concat_ws(" ", first_word, F.regexp_replace(name, pattern, ""))


def build_gazetteer(silver_df: DataFrame) -> DataFrame:
    """Map every city and street spelling to its canonical place.

    Names are standardised first. Cities are then corrected, followed by the streets within
    each corrected city.

    Returns:
        One row per cleaned ``cidade`` and ``logradouro``, with its ``row_count``; the canonical ``city``,
        ``street`` and stable ``place_id``; whether a typo, an initial or a suffix was ``corrected``;
        and the place's ``place_rows`` and representative ``latitude`` and ``longitude``.
    """
    spellings_df = checkpoint_rows(_standardise_spellings(silver_df))

    spellings_df = _resolve_name_variants(
        spellings_df, "city", SAME_CITY_METRES, initials=True
    )
    spellings_df = _correct_typos(
        spellings_df,
        "city",
        _find_typo_links(_aggregate_names(spellings_df, "city"), SAME_CITY_METRES),
    )
    spellings_df = spellings_df.withColumn("scope", F.col("city"))
    spellings_df = _resolve_name_variants(
        spellings_df, "street", SAME_STREET_METRES, initials=False
    )
    spellings_df = _correct_typos(
        spellings_df,
        "street",
        _find_typo_links(_aggregate_names(spellings_df, "street"), SAME_STREET_METRES),
    )

    place_lookup = Lookup(
        _aggregate_names(spellings_df, "street").withColumnRenamed("name", "street"),
        ["scope", "street"],
    )
    return place_lookup.join(spellings_df).selectExpr(
        "cidade",
        "logradouro",
        "row_count",
        r"md5(concat(city, '\n', street)) AS place_id",
        "city",
        "street",
        "corrected",
        "payload.rows AS place_rows",
        "payload.latitude",
        "payload.longitude",
    )


def _standardise_spellings(silver_df: DataFrame) -> DataFrame:
    """Return each spelling's row count, median position and standardised form, excluding repeated header rows."""
    valid_df = silver_df.filter(has_valid_names(*_SPELLING_KEY)).filter(
        "cidade != 'CIDADE' OR logradouro != 'LOGRADOURO'"
    )
    valid_df = checkpoint_rows(valid_df.select(*_SPELLING_KEY, *COORDINATES))
    count_exprs = F.count("*").alias("row_count"), F.count_if(is_located()).alias(
        "located_rows"
    )
    return (
        valid_df.groupBy(*_SPELLING_KEY)
        .agg(*count_exprs)
        .join(
            compute_median_positions(valid_df.filter(is_located()), _SPELLING_KEY).drop(
                "group_rows"
            ),
            _SPELLING_KEY,
            "left",
        )
        .withColumns(
            {"city": normalize_text("cidade"), "street": normalize_text("logradouro")}
        )
        .withColumn("city", expand_abbreviation(F.col("city"), PLACE_ABBREVIATIONS))
        .withColumn(
            "street", expand_abbreviation(F.col("street"), STREET_ABBREVIATIONS)
        )
        .withColumns({"scope": F.lit(""), "corrected": F.lit(False)})
    )


def _aggregate_names(spellings_df: DataFrame, column: str) -> DataFrame:
    """Aggregate spellings by scope and name.

    ``payload`` holds the total row count and the position of the spelling with the most geolocated rows.
    """
    # The hash is a deterministic tie-breaker, so both coordinates come from the same spelling in every run.
    ordering_key = F.col("located_rows") * 2**32 + F.hash("cidade", "logradouro")
    position = (F.max_by(name, ordering_key).alias(name) for name in COORDINATES)
    payload = F.struct(F.sum("row_count").alias("rows"), *position)
    return spellings_df.groupBy("scope", F.col(column).alias("name")).agg(
        payload.alias("payload")
    )


def _find_typo_links(names_df: DataFrame, max_distance_m: int) -> DataFrame:
    """Link each ``variant`` to any much more frequent ``target`` that differs by a single typo.

    A typo is one substitution, deletion or insertion, or a transposition of two letters.
    """
    left, right = (
        F.expr(f"struct(payload_{side}.*, name_{side} AS name)") for side in "ab"
    )
    ordered_pair = F.least(left, right).alias("rare"), F.greatest(left, right).alias(
        "common"
    )
    return (
        find_similar_names(names_df, MAX_TYPO_EDITS)
        .select("scope", "distance", evaluate_once(*ordered_pair))
        .filter(F.col("common.rows") >= MIN_FREQUENCY_RATIO * F.col("rare.rows"))
        .filter(
            "distance = 1 OR array_sort(split(rare.name, '')) = array_sort(split(common.name, ''))"
        )
        .filter(_may_be_same_place("rare", "common", max_distance_m))
        .selectExpr(
            "scope",
            "rare.name AS variant",
            "common.name AS target",
            "common.rows AS target_rows",
        )
    )


def _may_be_same_place(left: str, right: str, max_distance_m: int) -> Column:
    """Check that two names have the same digits and, if both have coordinates, lie within ``max_distance_m``."""
    same_digits = F.expr(
        rf"regexp_replace({left}.name, r'\D', '') = regexp_replace({right}.name, r'\D', '')"
    )
    distance_m = great_circle_m(
        f"{left}.latitude",
        f"{left}.longitude",
        f"{right}.latitude",
        f"{right}.longitude",
    )
    return same_digits & (
        F.isnull(f"{left}.latitude")
        | F.isnull(f"{right}.latitude")
        | (distance_m <= max_distance_m)
    )


def _resolve_name_variants(
    spellings_df: DataFrame, column: str, max_distance_m: int, initials: bool
) -> DataFrame:
    """Resolve names with a suffix or an initial (such as ``P. ALEGRE``) to a matching canonical name.

    A variant can match several places, so each spelling uses the most frequent candidate near its own position.
    If there is none, for example because its coordinates are wrong, it falls back to its name's representative position.
    """
    names_df = checkpoint_rows(
        _aggregate_names(spellings_df, column).selectExpr(
            "scope", "name", "struct(payload.*, name) AS target"
        )
    )
    abbreviated_name = (
        F.regexp_replace("name", r"^(\p{L})\p{L}+ ", "$1. ")
        if initials
        else F.col("name")
    )
    forms_df = names_df.filter(
        ~F.col("name").rlike(r"^\p{L}\. ") | F.lit(not initials)
    ).select(
        "scope",
        F.explode(F.array_distinct(F.array("name", abbreviated_name))).alias("form"),
        "target",
    )
    name_position_lookup = Lookup(
        names_df.toDF("scope", column, "typical"), ["scope", column]
    )
    spelling_position = F.struct(*COORDINATES, F.col(column).alias("name")).alias("own")
    variants_df = spellings_df.select(
        *_SPELLING_KEY,
        "scope",
        column,
        spelling_position,
        F.regexp_replace(column, _SUFFIX_PATTERN, "").alias("form"),
    )
    candidates_df = Lookup(forms_df, ["scope", "form"]).join(
        variants_df, "inner", F.col("target.name") != F.col(column)
    )

    matches_own_position = _may_be_same_place("own", "target", max_distance_m)
    matches_df = name_position_lookup.join(candidates_df).filter(
        matches_own_position | _may_be_same_place("typical", "target", max_distance_m)
    )
    ordering_key = F.struct(matches_own_position, "target.rows", "target.name")
    best_matches_df = matches_df.groupBy(*_SPELLING_KEY).agg(
        F.max(ordering_key)["name"].alias("target")
    )
    return checkpoint_rows(
        _apply_target_names(
            spellings_df.join(best_matches_df, _SPELLING_KEY, "left"), column
        )
    )


def _apply_target_names(spellings_df: DataFrame, column: str) -> DataFrame:
    corrections = {
        column: F.coalesce("target", column),
        "corrected": F.col("corrected") | F.isnotnull("target"),
    }
    return spellings_df.withColumns(corrections).drop("target")


def _correct_typos(
    spellings_df: DataFrame, column: str, links_df: DataFrame
) -> DataFrame:
    """Replace each variant with its most frequent target that is not itself a variant, to avoid chained corrections."""
    links_df = checkpoint_rows(links_df)
    best_matches_df = (
        links_df.join(
            links_df.selectExpr("scope", "variant AS target"),
            ["scope", "target"],
            "left_anti",
        )
        .groupBy("scope", F.col("variant").alias(column))
        .agg(most_frequent("target", "target_rows").alias("target"))
    )
    return _apply_target_names(
        Lookup(best_matches_df, ["scope", column]).join(spellings_df), column
    )


def address_resolution(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Write a gazetteer that maps every city and street spelling to one canonical place.

    Overwrites the ``gazetteer`` table. Join it to silver on ``cidade`` and ``logradouro`` to count
    offences by ``place_id`` instead of by spelling.
    """
    gazetteer_df = build_gazetteer(
        read_silver(spark, data_dir, config, "cidade", "logradouro", *COORDINATES)
    )
    return (
        Namespace.open(spark, config.namespace)
        .table("gazetteer")
        .overwrite(gazetteer_df)
    )
