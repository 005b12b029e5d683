"""Published tables: a list of versions, of which the last one counts.

Each table is a folder of loads, which are written once and never changed.
A version names the loads that make up every table.  Adding a version to the list is
one small write, so all tables switch together, and a run stopped before it
leaves only loads that nobody reads.  Earlier versions stay readable.

The loads of a table are named by part.  A version can take over the parts of
the one before it and add or replace some: a row moves between tables
when one version holds the new parts of both.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.sql import ident, literal
from finmart.sources.workspace import path_exists

_LIST = "number int, name string, tables map<string,map<string,string>>"


class Version(NamedTuple):
    """``tables`` gives the load of each part of each table."""

    number: int
    name: str
    tables: dict[str, dict[str, str]]


def write_load(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a load of ``table``; returns its name.  Nobody reads it before a version names it."""
    load = f"v{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{table}/load={load}")
    return load


def write_loads(frames: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write a load of each table, all at once: small tables then don't wait for each other."""
    with ThreadPoolExecutor(len(frames)) as pool:
        return dict(zip(frames, pool.map(lambda table: write_load(frames[table], root, table), frames), strict=True))


def read_load(like: DataFrame, root: str, table: str, load: str) -> DataFrame:
    """The load that ``like`` was written to."""
    return like.sparkSession.read.schema(like.schema).parquet(f"{root}/{table}/load={load}")


def find_version(spark: SparkSession, root: str, name: str | None = None) -> Version | None:
    """The last version, or the last one called ``name``."""
    if not path_exists(spark, f"{root}/versions"):
        return None
    listed = spark.read.schema(_LIST).parquet(f"{root}/versions")
    found = listed.where(F.lit(name).isNull() | (F.col("name") == name)).orderBy(F.desc("number"), "name").first()
    return found and Version(found.number, found.name, found.tables)


def add_version(spark: SparkSession, root: str, name: str, tables: Mapping[str, Mapping[str, str]]) -> Version:
    """Switch all tables to these loads."""
    last = find_version(spark, root)
    version = Version(last.number + 1 if last else 1, name, {t: dict(parts) for t, parts in tables.items()})
    spark.createDataFrame([version], _LIST).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def read_version(spark: SparkSession, root: str, version: Version, table: str, part: str | None = None) -> DataFrame:
    """A table, or one of its parts, as it stood in ``version``."""
    loads = [load for p, load in version.tables[table].items() if part in (None, p)]
    return spark.read.parquet(*[f"{root}/{table}/load={load}" for load in loads])


def register_views(spark: SparkSession, database: str, root: str, version: Version, fixed: bool = False) -> None:
    """Name the tables of ``version`` in a database: always as they stand in the last version or, if ``fixed``, in this one.

    The views look up the loads when they are read, in one place for all
    tables of a query, so a query never mixes two versions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(database)}")
    chosen = f"WHERE number = {version.number}" if fixed else ""
    tables = f"(SELECT max_by(tables, number) FROM parquet.{ident(f'{root}/versions')} {chosen})"
    for table in version.tables:
        spark.sql(
            f"CREATE OR REPLACE VIEW {ident(database)}.{ident(table)} AS SELECT * EXCEPT (load) FROM parquet.{ident(f'{root}/{table}')} "
            f"WHERE array_contains(map_values({tables}[{literal(table)}]), load)"
        )
