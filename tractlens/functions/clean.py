"""Column expressions that clean raw text values.

Every helper returns a ``Column`` built from Spark's built-in functions, so
cleaning stays inside whole-stage code generation: no Python runs per row.
ANSI mode is assumed on, therefore all parsing goes through ``try_cast`` or
a pattern check and never raises on bad text.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Words such as 'NaN' or 'Infinity',
# hexadecimal forms and type suffixes are not numbers in the raw files.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Missing-value code of the vulnerability files, whatever its decimals.
VULNERABILITY_MISSING = -999.0
# Survey and vulnerability files mark "not available" with large negative
# codes (e.g. -666666666, -222222222); anything at or below this is not data.
NEGATIVE_CODE_FLOOR = -100000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; empty, null and non-numeric text give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str, dtype: str = "int") -> Column:
    """Text holding a whole number to an integer type, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def sentinel_to_null(x: Column, values: tuple[float, ...] = (VULNERABILITY_MISSING,),
                     floor: float | None = NEGATIVE_CODE_FLOOR) -> Column:
    """Null out sentinel codes of an already numeric column.

    ``values`` are exact codes (-999 matches -999, -999.0, -999.0000 once
    parsed); ``floor`` nulls every value not greater than it.
    """
    cond = x.isin(*values) if values else F.lit(False)
    if floor is not None:
        cond = cond | (x <= F.lit(floor))
    return F.when(~cond, x)


def parse_measure_value(c: Column | str) -> Column:
    """Parse a numeric text field of the vulnerability or survey files."""
    return sentinel_to_null(parse_number(c))


def zero_pad(c: Column | str, width: int = 5) -> Column:
    """Left-pad with zeros to ``width``; longer values are never cut."""
    x = _col(c)
    return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)


def text_flag(c: Column | str, true_word: str) -> Column:
    """True iff the trimmed, lower-cased text equals ``true_word``; missing is false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit(true_word.lower()), F.lit(False))


def coerce_date(c: Column | str, fmt: str) -> Column:
    """Text to date with the given pattern; bad or empty text gives null."""
    t = F.trim(_col(c))
    return F.when(t != "", F.try_to_date(t, fmt))


def matches_word(c: Column | str, words: tuple[str, ...]) -> Column:
    """True when the text holds one of ``words`` as a whole word, any case.

    Null text never matches.
    """
    pattern = "(?i)\\b(" + "|".join(re.escape(w) for w in words) + ")\\b"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def optional_column(df: DataFrame, names: tuple[str, ...] | list[str],
                    dtype: str = "string") -> Column:
    """The first of ``names`` present in ``df`` (coalesced in order), else a null column."""
    present = [F.col(n) for n in names if n in df.columns]
    if not present:
        return F.lit(None).cast(dtype)
    return F.coalesce(*present) if len(present) > 1 else present[0]


def shortest_decimal_text(x: Column) -> Column:
    """A double as the shortest decimal text that reads back to it, never
    in exponent form ('-88.0' becomes '-88', '1.0E-4' becomes '0.0001')."""
    s = x.cast("string")
    is_exp = s.rlike(r"^-?[0-9]([.][0-9]*)?E-?[0-9]+$")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    frac = F.regexp_extract(s, r"^-?[0-9][.]?([0-9]*)E", 1)
    digits = F.concat(F.regexp_extract(s, r"^-?([0-9])", 1), frac)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    k = F.length(frac)
    neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    pos = F.when(exp >= k, F.concat(sign, digits, F.repeat(F.lit("0"), exp - k))) \
        .otherwise(F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                            F.substring(digits, exp + 2, F.lit(1000))))
    plain = F.when(is_exp, F.when(exp < 0, neg).otherwise(pos)).otherwise(s)
    # drop trailing zeros of a fraction, then a bare trailing point
    no_zeros = F.when(plain.contains("."), F.regexp_replace(plain, r"0+$", "")).otherwise(plain)
    trimmed = F.regexp_replace(no_zeros, r"[.]$", "")
    return F.when(x.isNotNull() & ~F.isnan(x), trimmed)


def normalize_names(names: list[str]) -> list[str]:
    """Lower snake-case names for a header, each used once.

    A name is its words, that is its runs of letters and digits. Where an
    earlier column has the same name, the first free number is added. A
    header that is already so stays as it is.
    """
    used: dict[str, None] = {}
    for raw in names:
        name = "_".join(re.findall(r"[^\W_]+", raw.lower())) or "col"
        name = name if name[0].isalpha() else f"c_{name}"
        numbered = (f"{name}_{n}" for n in itertools.count(1))
        used[name if name not in used else next(x for x in numbered if x not in used)] = None
    return list(used)
