"""Text normalisation and search-pattern helpers, as Spark Column expressions.

Each rule has a Column form, used when the parameters are themselves data
(one search per logged request), and where useful a scalar form for a single
parameter given by the caller.  Both follow the same rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of incoming text: space, tab, LF, CR, NUL and
# vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

_INT_TEXT = r"^[+-]?[0-9]+$"
# A whole-number-or-not numeric literal: optional sign, digits with an optional
# fraction, optional exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_text(c: Column) -> Column:
    return F.btrim(c, F.lit(TRIM_CHARS))


def clean_text(c: Column) -> Column:
    """Trimmed text, with an empty result turned into null."""
    t = trim_text(c)
    return F.when(t != F.lit(""), t)


def py_trim(s: str | None) -> str | None:
    return None if s is None else s.strip(TRIM_CHARS)


def int_from_text(c: Column) -> Column:
    """Integer value of an integer literal (optional sign, digits), else null."""
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def is_int_text(c: Column) -> Column:
    return c.rlike(_INT_TEXT)


# ---------------------------------------------------------------- LIKE patterns


def py_like_pattern(term: str, prefix_only: bool = False) -> str:
    """A Spark LIKE pattern (escape ``\\``) for a search term.

    ``%`` and ``_`` in the term stay wildcards.  A backslash makes the next
    character literal, whatever it is, so ``\\x`` means ``x``.  Spark only
    accepts the escape before ``%``, ``_`` or ``\\``, so other escapes are
    rewritten to the bare character.  The term is wrapped in ``%`` (contains)
    or followed by ``%`` (prefix).
    """
    raw = ("" if prefix_only else "%") + term + "%"
    out = []
    i = 0
    while i < len(raw):
        ch = raw[i]
        if ch == "\\" and i + 1 < len(raw):
            nxt = raw[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
        elif ch == "\\":
            out.append("\\\\")
            i += 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


_PAIR = "\u0001"


def like_pattern(term: Column, prefix_only: bool = False) -> Column:
    """Column form of :func:`py_like_pattern`."""
    raw = F.concat(F.lit("" if prefix_only else "%"), term, F.lit("%"))
    # Protect escaped backslashes, drop escapes before ordinary characters,
    # then restore the protected pairs.
    protected = F.regexp_replace(raw, r"\\\\", _PAIR)
    dropped = F.regexp_replace(protected, r"\\([^%_])", "$1")
    return F.regexp_replace(dropped, _PAIR, r"\\\\")


def ilike(c: Column, pattern: Column | str) -> Column:
    """Case-insensitive LIKE with ``\\`` as the escape character.

    A null column never matches (the result is false, not null).
    """
    p = pattern if isinstance(pattern, Column) else F.lit(pattern)
    return F.coalesce(F.ilike(c, p, F.lit("\\")), F.lit(False))


# ---------------------------------------------------------------- ID filter text


class IdSpecError(ValueError):
    """A numeric bound in an ID filter text is not a whole number."""


def _py_whole(text: str) -> int:
    if re.fullmatch(_INT_TEXT, text):
        return int(text)
    value = float(text)
    if not value.is_integer():
        raise IdSpecError(f"not a whole number: {text!r}")
    return int(value)


def parse_id_spec(spec: str | None) -> tuple[int | None, int | None, int | None]:
    """Parse an ID filter text into (equal, lower, upper) bounds.

    A numeric text means equality ("-2" is the ID -2).  Otherwise spaces are
    removed and the text split at its first "-": a numeric left part is an
    inclusive lower bound, a numeric right part an inclusive upper bound, and
    anything else adds no condition.
    """
    s = py_trim(spec or "") or ""
    if re.fullmatch(_NUMERIC_TEXT, s):
        return _py_whole(s), None, None
    s = s.replace(" ", "")
    left, sep, right = s.partition("-")
    lo = _py_whole(left) if re.fullmatch(_NUMERIC_TEXT, left) else None
    hi = _py_whole(right) if sep and re.fullmatch(_NUMERIC_TEXT, right) else None
    return None, lo, hi


def id_spec_condition(spec: str | None, id_col: Column) -> Column:
    eq, lo, hi = parse_id_spec(spec)
    cond = F.lit(True)
    if eq is not None:
        cond = cond & (id_col == F.lit(eq))
    if lo is not None:
        cond = cond & (id_col >= F.lit(lo))
    if hi is not None:
        cond = cond & (id_col <= F.lit(hi))
    return cond


def _whole_value(t: Column) -> tuple[Column, Column]:
    """(value, ok) for a numeric text column: ok is false for a fraction."""
    as_int = t.try_cast("bigint")
    as_dbl = t.try_cast("double")
    exact = t.rlike(_INT_TEXT)
    whole = F.when(exact, as_int).otherwise(F.when(as_dbl == F.floor(as_dbl), as_dbl.cast("bigint")))
    ok = F.when(exact, as_int.isNotNull()).otherwise(as_dbl == F.floor(as_dbl))
    return whole, F.coalesce(ok, F.lit(False))


def id_spec_filter_parts(spec: Column) -> tuple[Column, Column, Column, Column]:
    """(equal, lower, upper, ok) for an ID filter text column."""
    s = F.coalesce(trim_text(spec), F.lit(""))
    numeric = s.rlike(_NUMERIC_TEXT)
    eq_val, eq_ok = _whole_value(s)
    nospace = F.regexp_replace(s, " ", "")
    pos = F.instr(nospace, "-")
    left = F.when(pos > 0, F.substring_index(nospace, "-", 1)).otherwise(nospace)
    right = F.when(pos > 0, F.substring(nospace, pos + 1, 1 << 30))
    left_num = left.rlike(_NUMERIC_TEXT)
    right_num = F.coalesce(right.rlike(_NUMERIC_TEXT), F.lit(False))
    lo_val, lo_ok = _whole_value(left)
    hi_val, hi_ok = _whole_value(right)
    equal = F.when(numeric, eq_val)
    lower = F.when(~numeric & left_num, lo_val)
    upper = F.when(~numeric & right_num, hi_val)
    ok = F.when(numeric, eq_ok).otherwise((~left_num | lo_ok) & (~right_num | hi_ok))
    return equal, lower, upper, ok


def id_bounds_condition(id_col: Column, equal: Column, lower: Column, upper: Column) -> Column:
    return (
        (equal.isNull() | (id_col == equal))
        & (lower.isNull() | (id_col >= lower))
        & (upper.isNull() | (id_col <= upper))
    )
