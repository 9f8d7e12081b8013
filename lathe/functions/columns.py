"""Native column expressions for cleaning and labelling rows.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Country codes kept as their own group by the trial conversion job.
KEPT_COUNTRIES = ("GB", "US", "IN", "UNKNOWN")

# Country codes the trial conversion job folds into one European group.
EUROPEAN_COUNTRIES = (
    "BE BG CZ DK DE EE IE EL ES FR HR IT CY LV LT LU HU MT NL AT PL PT RO SI SK FI SE CH IS NO LI EU"
).split()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false(flag: str | Column) -> Column:
    """True only where the flag is false; a NULL flag counts as not false.

    A null-safe comparison is never NULL itself and, unlike a ``coalesce``,
    is pushed down to the Parquet scan as a row-group filter.
    """
    return _col(flag).eqNullSafe(F.lit(False))


def keep_false(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag is false; rows with a true or NULL flag are dropped."""
    return df.where(is_false(flag))


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in the listed columns in one projection; other values pass unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns})


def label_not_positive(c: str | Column) -> Column:
    """1 unless the value is above 0; NULL gives 1 (nothing recorded means nothing watched)."""
    return F.when(_col(c) > 0, F.lit(0)).otherwise(F.lit(1))


def label_at_least(c: str | Column, threshold: int | float = 1) -> Column:
    """1 when the value is at least the threshold, else 0; NULL gives 0."""
    return F.when(_col(c) >= threshold, F.lit(1)).otherwise(F.lit(0))


def group_values(
    c: str | Column,
    kept: Sequence[str] = KEPT_COUNTRIES,
    groups: dict[str, Sequence[str]] | None = None,
    default: str = "OTHER",
) -> Column:
    """Map a text value to itself when kept, to a named group when listed, else to the default.

    Matching is exact: case and spaces count, and NULL falls to the default.
    """
    groups = {"EUROPE": EUROPEAN_COUNTRIES} if groups is None else groups
    value = _col(c)
    out = F.when(value.isin(list(kept)), value)
    for name, members in groups.items():
        out = out.when(value.isin(list(members)), F.lit(name))
    return out.otherwise(F.lit(default))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def scaled(c: str | Column, factor: float = 100.0) -> Column:
    """The value times a factor as a double (for example a proportion as a percentage)."""
    return _col(c).cast("double") * F.lit(float(factor))


def within_int32(c: str | Column) -> Column:
    """True when a whole number fits a 32-bit signed integer."""
    return _col(c).between(-(2**31), 2**31 - 1)


def month_of(c: str | Column) -> Column:
    """First day of the month of a date: the partition value of monthly tables."""
    return F.trunc(_col(c), "month")
