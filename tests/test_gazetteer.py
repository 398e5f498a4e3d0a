"""Test resolving address spellings to canonical places. All places and misspellings are synthetic."""

from blotterlake.plans.repair.gazetteer import address_resolution
from tests.compare import query_silver, collect_dicts
from tests.landing import write_landed_tables, make_occurrence

FLORES = ("PORTO ALTO", "RUA DAS FLORES")

# Maps each (city, street) spelling to (row count, latitude, expected canonical place).
SPELLINGS = {
    ("PORTO ALTO", "RUA DAS FLORES"): (20, "-22.5", FLORES),
    ("PORTO ALTO", "R. DAS FLÔRES"): (2, "-22.5", FLORES),
    ("PORTO ALTO", "RUA DAS FLORES, EM FRENTE AO BAR; À DIREITA"): (1, "-22.5", FLORES),
    ("PORTO ALTO", "RUA DAS FLROES"): (1, "-22.501", FLORES),
    ("PORTO ALTO", "RUA DAS FLORS"): (1, "0", FLORES),
    ("PORTO ATLO", "RUA DAS FLOES"): (1, "-22.5", FLORES),
    ("P. ALTO", "RUA  DAS\tFLORES"): (1, "-22.5", FLORES),
    ("PORTO ALTO", "RUA DAS FLORAS"): (2, "-22.6", ("PORTO ALTO", "RUA DAS FLORAS")),
    ("PORTO ALTO", "RUA DAS CORES"): (1, "-22.5", ("PORTO ALTO", "RUA DAS CORES")),
    ("PORTO ALTO", "AV. 12"): (9, "-22.5", ("PORTO ALTO", "AVENIDA 12")),
    ("PORTO ALTO", "AVENIDA 13"): (1, "-22.5", ("PORTO ALTO", "AVENIDA 13")),
    ("PORTO ALVO", "RUA DAS FLORES"): (3, "-24.5", ("PORTO ALVO", "RUA DAS FLORES")),
    ("PORTO ALTO", "RODOVIA SP"): (5, "-22.5", ("PORTO ALTO", "RODOVIA SP")),
    ("PORTO ALTO", "RODOVIA SP - 330"): (
        2,
        "-22.5",
        ("PORTO ALTO", "RODOVIA SP - 330"),
    ),
    ("PORTO ALTO", "RODOVIA SP - 348"): (
        2,
        "-22.75",
        ("PORTO ALTO", "RODOVIA SP - 348"),
    ),
    ("PORTO ALTO", "RUA DAS FLORES - DISTRITO SUL"): (
        1,
        "-22.7",
        ("PORTO ALTO", "RUA DAS FLORES - DISTRITO SUL"),
    ),
    ("PONTAL ALTO", "RUA DO SOL"): (2, "-19.0", ("PONTAL ALTO", "RUA DO SOL")),
    ("P. ALTO", "RUA DO SOL"): (1, "-19.0", ("PONTAL ALTO", "RUA DO SOL")),
}


def test_corrects_typos_without_merging_nearby_or_same_named_places(spark, tmp_path):
    row_overrides = [
        {"cidade": "CIDADE", "logradouro": "LOGRADOURO"},
        {"logradouro": "nan"},
        {"cidade": None},
    ]
    for (city, street), (count, latitude, _) in SPELLINGS.items():
        row_overrides += [
            {"cidade": city, "logradouro": street, "latitude": latitude}
        ] * count
    data_dir = write_landed_tables(
        tmp_path,
        occurrences=[make_occurrence(n, **row) for n, row in enumerate(row_overrides)],
    )
    gazetteer = {
        (row.cidade, row.logradouro): row
        for row in address_resolution(spark, data_dir).collect()
    }

    expected_places = {spelling: place for spelling, (_, _, place) in SPELLINGS.items()}
    assert {
        spelling: (row.city, row.street) for spelling, row in gazetteer.items()
    } == expected_places
    assert len({row.place_id for row in gazetteer.values()}) == len(
        set(expected_places.values())
    )
    unlocated_row = gazetteer["PORTO ALTO", "RUA DAS FLORS"]
    assert (
        unlocated_row.corrected,
        unlocated_row.row_count,
        unlocated_row.place_rows,
        unlocated_row.latitude,
    ) == (True, 1, 27, -22.5)


def test_resolves_all_rare_city_spellings_and_preserves_row_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sql = """SELECT strip_accents(city) AS city, count(*) AS row_count FROM silver_rows
             WHERE city IS NOT NULL AND street <> 'LOGRADOURO' GROUP BY ALL"""
    spellings = query_silver(data_dir, sql)
    canonical_cities = {row["city"] for row in spellings if row["row_count"] >= 100}
    gazetteer = collect_dicts(address_resolution(spark, data_dir))

    assert len(spellings) > 2 * len(canonical_cities)
    assert {row["city"] for row in gazetteer} == canonical_cities
    assert sum(row["row_count"] for row in gazetteer) == sum(
        row["row_count"] for row in spellings
    )
