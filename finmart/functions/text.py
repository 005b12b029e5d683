"""Text rules: missing-value tokens, trimming, title case and name folding.

Functions take a column *name* and return a Column built from one SQL
expression.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.functions.sql import ident, in_list, literal

# The cell values that pandas' CSV reader treats as missing by default.  Exact
# matches only: case and surrounding spaces count.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Python's str.strip() removes (str.isspace() is true).
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
# Marks a word start after a non-letter for initcap; the feed never holds it.
_WORD_MARK = "\u0001"


def na_to_null_sql(name: str, tokens: tuple[str, ...] = NA_TOKENS) -> str:
    c = ident(name)
    return f"CASE WHEN {c} IN {in_list(tokens)} THEN NULL ELSE {c} END"


def na_to_null(name: str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL when the cell is exactly one of ``tokens``, else the cell unchanged."""
    return F.expr(na_to_null_sql(name, tokens))


def is_missing(name: str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when the cell is NULL or an NA token."""
    c = ident(name)
    return F.expr(f"({c} IS NULL OR {c} IN {in_list(tokens)})")


def strip_sql(expr: str) -> str:
    return f"btrim({expr}, {literal(WHITESPACE)})"


def strip_whitespace(name: str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included)."""
    return F.expr(strip_sql(ident(name)))


def title_sql(expr: str) -> str:
    marked = f"regexp_replace(lower({expr}), {literal('([^\\p{L} ])(?=\\p{L})')}, {literal('$1' + _WORD_MARK + ' ')})"
    return f"replace(initcap({marked}), {literal(_WORD_MARK + ' ')}, '')"


def title_case(name: str) -> Column:
    """Upper-case the first letter after any non-letter, lower-case the rest.

    ``high-net worth`` -> ``High-Net Worth``, ``b2b`` -> ``B2B``, ``SME`` ->
    ``Sme``.  ``initcap`` alone starts words only after spaces, so a marker
    and a space are put after every other non-letter that precedes a letter,
    and removed again after ``initcap``.
    """
    return F.expr(title_sql(ident(name)))


def normalize_category(name: str) -> Column:
    """Trim, then title-case.  Whitespace-only text becomes ``''``."""
    return F.expr(title_sql(strip_sql(ident(name))))


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of all scripts and their base letters.

    Derived from Unicode canonical decompositions: a letter maps to what is
    left of its decomposition once combining marks are dropped.
    """
    src, dst = [], []
    for ch in map(chr, range(0xC0, 0x10000)):  # translate() counts characters beyond as two
        if unicodedata.decomposition(ch):
            base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
            if len(base) == 1 and base != ch and base < "\U00010000":
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def fold_name(name: str) -> Column:
    """Lower case, accents dropped, whitespace runs made one space, trimmed.

    ``'  Côte  d'Ivoire'`` -> ``"cote d'ivoire"``.  Separate combining marks
    are removed and precomposed letters map to their base letter, all
    inside the JVM.
    """
    bare = f"translate(regexp_replace(lower({ident(name)}), {literal('\\p{Mn}+')}, ''), {literal(_ACCENTED)}, {literal(_BASE)})"
    spaced = f"regexp_replace({bare}, {literal('[' + WHITESPACE + ']+')}, ' ')"
    return F.expr(strip_sql(spaced))
