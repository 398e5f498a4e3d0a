"""Column name helpers. These operate only on headers, never on row data."""

import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence

YEAR_HEADER = "ANO_BO"
YEAR_COLUMN = "ano"


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark identifier so it can contain accents, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def rename_year_header(headers: Sequence[str | None]) -> list[str | None]:
    """Rename the first ``ANO_BO`` header (case-insensitive) to ``ano``."""
    year_index = next(
        (
            i
            for i, header in enumerate(headers)
            if header and header.upper() == YEAR_HEADER
        ),
        None,
    )
    return [
        YEAR_COLUMN if i == year_index else header for i, header in enumerate(headers)
    ]


def strip_accents(header: str) -> str:
    """Apply NFKD normalization and remove combining marks."""
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", header)
        if unicodedata.category(c)[0] != "M"
    )


def normalize_header(header: str) -> str:
    """Strip accents and expand ``DESC_`` to ``DESCRICAO_``, preserving case and ``DESCR_``."""
    return strip_accents(header).replace("DESC_", "DESCRICAO_")


def find_name_collisions(names: Iterable[str | None]) -> set[str]:
    """Return the names that collide under Spark's case-insensitive column resolution."""
    non_null_names = [name for name in names if name is not None]
    name_counts = Counter(name.lower() for name in non_null_names)
    return {name for name in non_null_names if name_counts[name.lower()] > 1}


def make_unique_names(
    headers: Sequence[str | None], reserved: Iterable[str] = ()
) -> list[str]:
    """Build unique column names by suffixing empty, duplicate and reserved headers with their position."""
    used_names = {name.lower() for name in reserved}
    names = []
    for position, header in enumerate(headers, start=1):
        name = header or f"unnamed_{position}"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names
