"""Outputs that are written once, into a folder named after the run key.

A folder counts when the mark beside it is there, which is written last.  A run
with the same key finds the folder and skips the work.  A folder without a mark
was left by a run that was stopped: nobody reads it, and the next run writes
beside it.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import __version__
from finmart.functions.sql import ident
from finmart.sources.workspace import create_file, list_names

_MARK = ".done"


def input_fingerprint(*inputs: DataFrame, parameters: str = "") -> str:
    """A run key that changes with any input row, with the parameters and with the library's version.

    Rows count, not files: a filtered or changed frame has a key of its own,
    and the same rows have the same key wherever they come from.
    """
    parts = [__version__, parameters, *(str(df.columns) for df in inputs)]
    sums = [
        df.selectExpr(f"{k} AS k", f"CAST(xxhash64({', '.join(map(ident, df.columns))}) AS DECIMAL(38,0)) AS h").groupBy("k").agg(F.count("h"), F.sum("h"))
        for k, df in enumerate(inputs)
    ]
    parts += [str(tuple(r)) for r in reduce(DataFrame.union, sums).orderBy("k").collect()]  # one row for each input
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def write_committed(spark: SparkSession, root: str, name: str, key: str, write: Callable[[str], None]) -> str:
    """Run ``write(folder)`` unless an earlier run with this key finished; returns the folder."""
    names = set(list_names(spark, f"{root}/{name}"))
    attempt, n = key, 0
    while attempt in names:
        if attempt + _MARK in names:
            return f"{root}/{name}/{attempt}"
        n += 1
        attempt = f"{key}-{n}"
    write(f"{root}/{name}/{attempt}")
    create_file(spark, f"{root}/{name}/{attempt}{_MARK}")
    return f"{root}/{name}/{attempt}"


def committed_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The finished folders of ``name`` in the order of their keys, found by one listing."""
    return [f"{root}/{name}/{n.removesuffix(_MARK)}" for n in sorted(list_names(spark, f"{root}/{name}")) if n.endswith(_MARK)]
