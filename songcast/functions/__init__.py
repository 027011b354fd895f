"""Column expressions: number parsing and name normalisation."""

from songcast.functions.names import (
    MODES,
    basic,
    connectors,
    lookup_key,
    normalize,
    normalize_names,
    strict,
)
from songcast.functions.parsing import parse_double, parse_int, parse_numeric_columns

__all__ = [
    "MODES",
    "basic",
    "connectors",
    "lookup_key",
    "normalize",
    "normalize_names",
    "parse_double",
    "parse_int",
    "parse_numeric_columns",
    "strict",
]
