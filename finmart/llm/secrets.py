"""Secret scan over a trigram inverted index, in DataFrame and SQL functions only.

Each rule's pattern is turned into a Boolean query over the trigrams that any
match must contain.  Postings of those trigrams are intersected to find the
documents that may match a rule, and only these are searched with its pattern.
A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re._constants as op
import re._parser as patterns
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.sql import ident
from finmart.sources.workspace import materialize


class Rule(NamedTuple):
    """``pattern`` is understood alike by Java and Python; its group ``value`` needs ``length`` characters."""

    kind: str
    pattern: str
    value: int = 0
    length: int = 0


#: In the order in which spans at one place are listed.
RULES = [
    Rule(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        value=1,
        length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
BASE_KINDS = ("assign", "access", "hex")

#: Alternatives of one stretch of a pattern that are told apart.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold in any match; a clause is a list of trigram sets, one of which is there whole.

    Trigrams are in lower case.  An empty list means that nothing is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []
    run = {""}  # every string that the current stretch of fixed text can be

    def end_run() -> None:
        nonlocal run
        sets = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in run}
        if all(sets):  # a set that contains another adds nothing
            clauses.append(sorted((x for x in sets if not any(y < x for y in sets)), key=sorted))
        run = {""}

    def strings(items: list) -> set[str] | None:
        """All strings that these parts can match, if they are few."""
        out = {""}
        for part in items:
            more = alternatives(*part)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a, b in product(out, more)}
        return out

    def alternatives(kind: object, value: object) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind is op.SUBPATTERN:
            return strings(value[3])
        if kind is op.BRANCH:
            found = [strings(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind is op.MAX_REPEAT and value[1] == 1:
            inner = strings(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    for part in patterns.parse(pattern):
        more = alternatives(*part)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            end_run()
        if more is not None:
            run = {a + b for a, b in product(run, more)}
    end_run()
    return clauses


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_key, kinds) of documents that hold the mandatory trigrams of rules which have any."""
    queries = [
        (rule.kind, n, len(clauses), k, len(option), trigram)
        for rule in rules
        for clauses in [trigram_query(rule.pattern)]
        for n, clause in enumerate(clauses)
        for k, option in enumerate(clause)
        for trigram in sorted(option)
    ]
    wanted = docs.sparkSession.createDataFrame(
        queries, "kind string, clause int, clauses int, option int, trigrams int, trigram string"
    )
    known = F.array(*(F.lit(t) for t in sorted({q[-1] for q in queries})))
    postings = docs.select("doc_key", F.lower("text").alias("low")).select(
        "doc_key", F.explode(F.filter(known, lambda t: F.contains("low", t))).alias("trigram")
    )
    options = (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_key", "kind", "clause", "clauses", "option", "trigrams")
        .agg(F.count_distinct("trigram").alias("found"))
        .where("found = trigrams")
    )
    return (
        options.groupBy("doc_key", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("doc_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """Spans of the column ``text`` that match, left to right and without overlap.

    The text between matches, and the matches, give the places in characters.
    """
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.value))
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    kind = "array<struct<start:int,rank:int,kind:string,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        more = F.when(F.length(x["value"]) >= rule.length, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(F.coalesce(end, begin).alias("at"), more.alias("found"))

    return F.when(F.rlike("text", F.lit(rule.pattern)), F.aggregate(parts, start, add, lambda done: done["found"]))


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """All rows and columns of ``docs`` and ``secrets``, an array of (start, rank, kind, end).

    Places count characters from 0, with an exclusive end; the array is sorted
    and never null.  Texts that are missing or empty hold no secrets.  A column
    called ``secrets`` is replaced.
    """
    # rows are told apart by all that can be hashed; maps can't
    hashed = [F.col(ident(f.name)) for f in docs.schema if "map<" not in f.dataType.simpleString()]
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(*hashed).alias("doc_key"))
    keyed = named.withColumn("row", F.col("row").dropFields("secrets")) if "secrets" in docs.columns and len(docs.columns) > 1 else named
    indexed = [r for r in rules if trigram_query(r.pattern)]
    maybe = materialize(candidates(keyed.select("doc_key", "text"), indexed), "secret-candidates")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(rule, order)
        found.append(F.coalesce(F.when(F.array_contains("kinds", rule.kind), spans) if rule in indexed else spans, none))
    return keyed.join(maybe, "doc_key", "left").select("row.*", F.array_sort(F.concat(*found)).alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.when(apart, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    rest = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
