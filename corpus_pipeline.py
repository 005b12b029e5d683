"""Prepares a text corpus for training, in five stages from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept and
the data folder, and returns documents with the same columns; the last one
returns token ids.  Between stages the documents are written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import bpe, mixing, near_duplicates, quality, secrets
from finmart.llm.queries import TOKENIZER
from finmart.sources.tables import read_table
from finmart.sources.workspace import materialize


def _with_text(docs: DataFrame, text: str) -> list:
    """The columns of ``docs``, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return [new[c].alias(c) if c in new else F.col(f"row.{c}").alias(c) for c in docs.columns]


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove menus, notices and symbol rows, and documents that mostly consist of them."""
    judged = docs.select(F.struct("*").alias("row"), quality.line_verdict()("text").alias("v"))
    return judged.where("v.kept").select("row", F.col("v.clean_text").alias("clean")).select(*_with_text(docs, "clean"))


def _number_texts(docs: DataFrame) -> DataFrame:
    """``row`` and ``text`` with ``number``: the id, or a new number for each further text of an id that has several."""
    digest = F.xxhash64("text")
    texts = docs.where("doc_id is not null").select("doc_id", digest.alias("digest"))
    several = texts.groupBy("doc_id").agg(F.min("digest").alias("first"), F.max("digest").alias("last")).where("first < last")
    further = texts.join(several, "doc_id").where("digest > first").select("doc_id", "digest").distinct()
    highest = texts.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    new = materialize(further.withColumn("new", F.monotonically_increasing_id() + highest + 1), "further-texts")
    known = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("digest")).join(new, ["doc_id", "digest"], "left")
    return known.select("row", "row.text", F.coalesce("new", "doc_id").alias("number"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; different texts with the same id are different documents."""
    numbered = _number_texts(docs)
    first = near_duplicates.near_duplicates(numbered, "number").where("kept and doc_id is not null").select(F.col("doc_id").alias("number")).distinct()
    known = numbered.where("number is not null").join(first, "number").dropDuplicates(["number"])
    return known.select("row.*").union(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    clean = found.select("row", secrets.redact(F.col("text"), F.col("secrets")).alias("clean"))
    return clean.select(*_with_text(docs, "clean"))


def leave_out_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix towards no toxic tokens and all others; documents with a rate under a half go.

    Every document counts wholly as toxic or not, by what is likelier.  If
    it counted in part, a few toxic documents could stay in a large corpus, made
    up for by slightly lower rates of all others.
    """
    labelled = mixing.label_domains(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    classifier = mixing.fit_classifier(labelled)
    if "toxic" not in classifier.domains:
        return docs
    toxic = F.col("p_toxic") > 0.5
    scored = mixing.score_domains(docs, classifier).withColumns({"p_toxic": toxic.cast("double"), "p_other": (~toxic).cast("double")})
    rated = mixing.fit_rates(scored, {**mixing.domain_totals(scored, ["other"]), "toxic": 0.0})
    return rated.where("rate >= 0.5").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    name = bpe.share_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids = docs.select("doc_id", "lang", "source", bpe.encoder(name)("text").alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("secret scan", hide_secrets),
    ("domain mix", leave_out_toxic),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
