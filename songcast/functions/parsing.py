"""Text-to-number parsing that never raises.

Raw fields are text. A field that is not a clean number becomes SQL null at
the scan instead of failing the job, so bad lines stay visible and countable.
Both parsers are plain column expressions, so they run inside whole-stage
code generation and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Surrounding whitespace is allowed and ignored; group 1
# is the number itself.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A 32-bit integer: optional sign and digits, nothing else (no padding).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c) -> Column:
    """Double value of decimal text, or null.

    Null, empty, `NA`, `nan`, `Infinity`, `120,5` and other non-decimal
    text give null, and so does a decimal whose value overflows to
    infinity. Zero is a value. One regular-expression extraction feeds the
    cast; text that does not match extracts as empty and casts to null.
    """
    value = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_int(c) -> Column:
    """32-bit int value of integer text, or null.

    Only an optional sign followed by digits parses; spaces, a decimal
    point, an exponent or a value outside the 32-bit range give null.
    """
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_numeric_columns(df, doubles=(), ints=()):
    """Replace text columns by their parsed double or int values."""
    exprs = {c: parse_double(c) for c in doubles}
    exprs.update({c: parse_int(c) for c in ints})
    return df.withColumns(exprs) if exprs else df
