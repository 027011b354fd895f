"""Name normalisation used to link songs, sales and lookup requests.

Artist names and titles are spelled differently by the catalogue, the shop
and the people typing requests. Three normalisers of increasing strength
are offered; a link is only as good as the mode both sides share:

* ``basic``: lower-case, then drop ASCII whitespace, commas and semicolons.
  Everything else, punctuation and no-break spaces included, stays. The
  result may be empty.
* ``strict``: lower-case, then drop ASCII whitespace and every Unicode
  punctuation character. Symbols (``$``, ``+``), accents and no-break spaces
  stay. An empty result is null, so it never links.
* ``connectors``: drop the whole words ``and``, ``feat`` and ``vs`` (any case)
  from the raw name, then apply ``strict``. Word characters are the letters
  and digits of any script, so ``Sandy`` keeps its ``and``. This must run on
  the raw name: after ``strict`` the word boundaries are gone.

All are built-in regular-expression column expressions (no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("basic", "strict", "connectors")

# Characters removed by the basic normaliser: ASCII whitespace, comma, semicolon.
BASIC_REMOVED = r"[\s,;]"

# Characters removed by the strict normaliser: ASCII whitespace and Unicode
# punctuation (categories Pc, Pd, Ps, Pe, Pi, Pf, Po).
STRICT_REMOVED = r"[\s\p{P}]"

# The connector words dropped before strict normalisation, as whole words.
CONNECTOR_WORDS = ["and", "feat", "vs"]
CONNECTOR_PATTERN = r"(?i)(?<![\p{L}\p{N}])(" + "|".join(CONNECTOR_WORDS) + r")(?![\p{L}\p{N}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basic(c) -> Column:
    """Lower-case and drop ASCII whitespace, commas and semicolons."""
    return F.regexp_replace(F.lower(_col(c)), BASIC_REMOVED, "")


def strict(c) -> Column:
    """Lower-case and drop whitespace and punctuation; empty becomes null."""
    out = F.regexp_replace(F.lower(_col(c)), STRICT_REMOVED, "")
    return F.nullif(out, F.lit(""))


def connectors(c) -> Column:
    """Drop the words and/feat/vs from the raw name, then apply `strict`."""
    return strict(F.regexp_replace(_col(c), CONNECTOR_PATTERN, ""))


def word_set(c) -> Column:
    """The distinct words of a name in `strict` form, without connector words.
    White space of any kind separates words, no-break spaces included."""
    words = F.transform(F.split(_col(c), r"(?U)\s+"), strict)
    return F.array_distinct(F.filter(words, lambda w: w.isNotNull() & ~w.isin(CONNECTOR_WORDS)))


def normalize(c, mode: str = "basic") -> Column:
    """Apply the normaliser named by `mode` (basic, strict or connectors)."""
    if mode == "basic":
        return basic(c)
    if mode == "strict":
        return strict(c)
    if mode == "connectors":
        return connectors(c)
    raise ValueError(f"unknown name mode {mode!r}; expected one of {MODES}")


def normalize_names(df, cols=("artist_name", "title"), mode: str = "basic"):
    """Replace each name column by its normalised form."""
    return df.withColumns({c: normalize(c, mode) for c in cols})


def lookup_key(artist, title, mode: str = "strict") -> Column:
    """`<artist>_<title>` of the normalised parts; null when either is null.

    `concat` (not `concat_ws`) is used on purpose: a missing part must give
    a missing key, never a key that silently matches something else.
    """
    a, t = normalize(artist, mode), normalize(title, mode)
    if mode == "basic":
        a, t = F.nullif(a, F.lit("")), F.nullif(t, F.lit(""))
    return F.concat(a, F.lit("_"), t)
