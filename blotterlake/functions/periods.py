"""Calendar periods, numbered so that consecutive periods differ by one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY, MONTHLY, QUARTERLY, ANNUAL = FREQUENCIES = (
    "diarios",
    "mensal",
    "trimestral",
    "anual",
)

# Maps keywords in a series name to its frequency class. Earlier entries take precedence.
_FREQUENCY_KEYWORDS = {
    "Diaria": DAILY,
    "Mensal": MONTHLY,
    "Trimestral": QUARTERLY,
    "Anual": ANNUAL,
    "Meta": ANNUAL,
}


def frequency_class(series_name: str) -> Column:
    """Infer the frequency class from the ``series_name`` column (case-sensitive); null if no keyword matches."""
    cases = " ".join(
        f"WHEN contains({series_name}, '{keyword}') THEN '{frequency}'"
        for keyword, frequency in _FREQUENCY_KEYWORDS.items()
    )
    return F.expr(f"CASE {cases} END")


def frequency_of(series_name: str) -> str | None:
    """Infer the frequency class from a single series name."""
    return next(
        (
            frequency
            for keyword, frequency in _FREQUENCY_KEYWORDS.items()
            if keyword in series_name
        ),
        None,
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def count_started_periods(frequency_expr: str, date_expr: str) -> Column:
    """Count the periods of a frequency class that start on or before a date.

    Daily series count weekdays only (Monday to Friday). Both arguments are SQL
    expressions. Returns null for a series with no frequency class.
    """
    days_since_epoch_monday = f"datediff({date_expr}, DATE '0001-01-01') + 7"
    return F.expr(f"""CASE {frequency_expr}
            WHEN '{DAILY}' THEN ({days_since_epoch_monday}) DIV 7 * 5 + least(weekday({date_expr}) + 1, 5)
            WHEN '{MONTHLY}' THEN year({date_expr}) * 12 + month({date_expr})
            WHEN '{QUARTERLY}' THEN year({date_expr}) * 4 + quarter({date_expr})
            WHEN '{ANNUAL}' THEN year({date_expr})
        END""")
