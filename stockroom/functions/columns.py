"""Column expressions shared by the jobs.

All of them are native Catalyst expressions, so they run inside
whole-stage code generation; no Python UDF is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.settings import DEFAULT, Vocabulary


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Status, document and name comparison form: outer spaces trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def has_marker(history: str | Column, markers: str | Iterable[str]) -> Column:
    """Case-insensitive, accent-sensitive substring test; null history is false."""
    if isinstance(markers, str):
        markers = [markers]
    up = F.upper(col(history))
    test = None
    for m in markers:
        t = up.contains(m)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def filled_variant(
    variant_code: str | Column = "variant_code",
    product_code: str | Column = "product_code",
    vocab: Vocabulary = DEFAULT,
) -> Column:
    """Variant code if it holds a non-whitespace character, else ``<product>_UNICO``.

    Real codes are kept untrimmed; a null product gives the bare suffix.
    """
    v = col(variant_code)
    return F.when(v.rlike(r"\S"), v).otherwise(
        F.concat(F.coalesce(col(product_code), F.lit("")), F.lit(vocab.placeholder_suffix))
    )


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def round2(c: str | Column) -> Column:
    """Round a double half to even at 2 decimals on the scaled value: rint(x*100)/100."""
    return F.rint(col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def round_digits(c: str | Column, digits: int) -> Column:
    scale = float(10**digits)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def weekday_name(day: str | Column, vocab: Vocabulary = DEFAULT) -> Column:
    """Portuguese weekday of a date; Monday first; null for a null day."""
    names = F.array(*[F.lit(n) for n in vocab.weekdays])
    return F.when(col(day).isNotNull(), F.element_at(names, F.weekday(col(day)) + F.lit(1)))


def week_start(day: str | Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(col(day), F.weekday(col(day)))


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def clean_seller(seller: str | Column = "seller", vocab: Vocabulary = DEFAULT) -> Column:
    """Seller with outer spaces trimmed; null, empty or blank becomes the default seller."""
    t = F.trim(col(seller))
    return F.when(t.isNull() | (t == ""), F.lit(vocab.default_seller)).otherwise(t)


def first_by_seq(c: str, seq: str = "seq") -> Column:
    """First non-null value of ``c`` in arrival order (``min_by`` skips null orderings)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq)))


def last_by_seq(c: str, seq: str = "seq") -> Column:
    """Last non-null value of ``c`` in arrival order."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq)))


def as_double(*names: str) -> list[Column]:
    return [F.col(n).cast("double").alias(n) for n in names]
