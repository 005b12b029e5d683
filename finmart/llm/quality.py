"""Line-first cleaning of documents.

Every line is judged by three rules: *punctuation* (mostly symbols, or long
without any sentence mark), *navigation* (a row of separated menu entries) and
*boilerplate* (short notices that sites repeat on every page).  Failing lines
are removed; a document that loses too much of its text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from finmart.llm.shingles import window_hashes

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARK = re.compile(r"[.!?;:,…。！？؟।]")
MENU_SEPARATOR = re.compile(r"[|»›•·]|(?<=\s)[>/](?=\s)")
BOILERPLATE = re.compile(
    r"(?<!\w)(((©|\(c\)|copyright) *)+(\d{4})?|all rights reserved|accept (all )?cookies|(this (web)?site |we )?uses? cookies( to [\w ]+)?"
    r"|cookie (policy|settings)|privacy policy|terms (of (use|service)|and conditions)|(please )?enable javascript( to \w+)?"
    r"|log ?in|sign (in|up)|subscribe (to (our|the) newsletter|now)|share (this|on)( \w+)?|read more|click here( to \w+)?"
    r"|skip to (main )?content|back to top|lorem ipsum)(?!\w)",
    re.IGNORECASE,
)

#: A line fails with more symbols per word than this.
MAX_SYMBOLS_PER_WORD = 0.5
#: A line of at least so many words must hold a sentence mark.
LONG_LINE_WORDS = 30
#: Menus have at least so many separators, with at most so many words for each.
MENU_SEPARATORS, MENU_ENTRY_WORDS = 2, 4
#: Longer lines, and those that such phrases make up less than half of, are ordinary prose that mentions them.
NOTICE_WORDS = 15
#: A document may lose at most this share of its words.
MAX_LOST = 0.3

REPEAT_WINDOW = 3
MIN_WORDS = 50

VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, lost_words bigint, clean_text string"
)


def line_fails(line: str, n_words: int) -> str | None:
    """The rule that ``line`` breaks, or None."""
    symbols = sum(map(line.count, "#*$%&|<>"))
    entries = len(MENU_SEPARATOR.findall(line))
    if entries >= MENU_SEPARATORS and n_words - entries <= MENU_ENTRY_WORDS * (entries + 1):
        return "navigation"
    if symbols > MAX_SYMBOLS_PER_WORD * n_words or (n_words >= LONG_LINE_WORDS and not SENTENCE_MARK.search(line)):
        return "punctuation"
    if n_words <= NOTICE_WORDS and 2 * sum(len(m[0].split()) for m in BOILERPLATE.finditer(line)) >= n_words > 0:
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once, the first occurrence included."""
    windows = window_hashes(words, REPEAT_WINDOW)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for k in range(REPEAT_WINDOW):
        inside[k : k + len(again)] |= again
    return int(inside.sum())


def judge(text: str | None, max_lost: float = MAX_LOST) -> tuple:
    """Counts, verdict and cleaned text of one document, in the order of ``VERDICT``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    clean, repeats, lost = [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            repeats += line in seen
            seen.add(line)
            if line_fails(line, n):
                lost += n
                continue
        clean.append(line)
    n_repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > 50 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeats,
        n_repeat,
        failed,
        not failed and lost <= max_lost * len(words),
        lost,
        "\n".join(clean),
    )


def line_verdict(max_lost: float = MAX_LOST) -> Callable:
    """Column function from a text to the struct ``VERDICT``.

    Missing and empty texts have no words and are rejected.  The result
    depends on the text alone, so repeated rows get equal verdicts.  Marked as
    non-deterministic only so that Spark evaluates it once when a query both
    filters on the verdict and returns parts of it.
    """

    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        names = [x.split()[0] for x in VERDICT.split(",")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64(), pa.string()]
        columns = zip(*(judge(t.as_py(), max_lost) for t in texts), strict=True) if len(texts) else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return verdict.asNondeterministic()
