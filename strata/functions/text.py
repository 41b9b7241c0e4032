"""Column expressions for the text cleaning rules every survey job shares.

All helpers return Spark ``Column`` objects built from built-in functions, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a field: ASCII controls that Java treats as
# white space, the no-break space and every other Unicode space separator.
WHITE_SPACE = (
    " \t\n\u000b\u000c\r\u001c\u001d\u001e\u001f"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of white space inside a label, for folding.
_INNER_SPACE = r"[\s\p{Z}]+"

# Decimal floating-point spelling: optional sign, digits with an optional point, or a
# point and digits, then an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN = r"^[+-]?nan$"
_POS_INF = r"^\+?inf(inity)?$"
_NEG_INF = r"^-inf(inity)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Field with white space removed at both ends; null stays null."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def text_key(c: Column | str) -> Column:
    """Grouping key: stripped text, a null field counting as the empty string."""
    return F.coalesce(strip(c), F.lit(""))


def parse_double(c: Column | str) -> Column:
    """Read stripped text as a double; text that is not a number gives null.

    Accepts an optional sign, digits with a decimal point, an exponent, and ``NaN`` or
    ``Infinity`` (also ``inf``) in any case. Grouped thousands (``1,234``), percent signs,
    Java type suffixes (``1d``) and hex literals are rejected. Never raises, whatever the
    ANSI setting.
    """
    t = strip(c)
    low = F.lower(t)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(low.rlike(_NAN), F.lit(float("nan")))
        .when(low.rlike(_POS_INF), F.lit(float("inf")))
        .when(low.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def fold_label(c: Column | str) -> Column:
    """Stripped, inner white space collapsed to one space, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(strip(c), _INNER_SPACE, " "))


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def four_digit_year(c: Column | str) -> Column:
    """The stripped YEAR as an integer when it is exactly four digits, else null."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{4}$"), t.cast("int"))


def percent_text(usage: Column) -> Column:
    """A fraction printed as a percentage with one decimal.

    Halves round away from zero and a decimal point is always used (``0.0625`` gives
    ``6.3``); NaN prints ``NaN`` and infinities ``Infinity``. Null stays null.
    """
    return F.format_string("%.1f", usage * F.lit(100.0))


def usage_line(key: Column, usage: Column) -> Column:
    """Report line ``- <key>: <p>%``, or ``- <key>: n/a`` when the usage is null.

    The key is passed as an argument, never spliced into a format pattern, so a ``%`` in a
    label prints unchanged.
    """
    return F.when(usage.isNull(), F.concat(F.lit("- "), key, F.lit(": n/a"))).otherwise(
        F.concat(F.lit("- "), key, F.lit(": "), percent_text(usage), F.lit("%"))
    )
