"""Helpers to write column rules as Spark SQL expression text.

Each rule becomes one ``F.expr`` call, parsed once in the JVM, instead of
dozens of client-side calls per column; plans also stay small because every
rule reads named columns of the previous projection.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL: ``a b`` -> `` `a b` ``."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal; non-printable and non-ASCII characters as \\uXXXX escapes."""
    out = []
    for ch in text:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def in_list(values) -> str:
    """``('a', 'b')`` for an IN test."""
    return "(" + ", ".join(literal(v) for v in values) + ")"
