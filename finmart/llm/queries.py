"""The operators of this subpackage over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import (
    bpe,
    importance,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secrets,
    shards,
    text_classifier,
    vector_codes,
)
from finmart.sources.tables import read_table
from finmart.sources.workspace import new_work_dir

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", quality.line_verdict()("text").alias("v")).select("doc_id", "v.*")
    return found.drop("clean_text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates found in every document."""
    docs = read_table(spark, data_dir, "documents")
    index = licenses.ContainmentIndex(licenses.TEMPLATES, licenses.template_word_counts(docs))
    return docs.select("doc_id", licenses.license_finder(index)("text").alias("v")).select("doc_id", "v.*")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded; digests of its token ids and of the decoded text."""
    name = bpe.share_tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encoder(name)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decoder(name)("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    rows = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document, by models that a seventh of the documents is held out from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(docs, held_out)


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which documents are taken so that nine tenths of all tokens are good text and none toxic."""
    docs = read_table(spark, data_dir, "documents")
    classifier = mixing.fit_classifier(mixing.label_domains(docs, read_table(spark, data_dir, "labels")))
    scored = mixing.score_domains(docs.select("doc_id", "text"), classifier).select("row.doc_id", "*").drop("row")
    tokens = sum(mixing.domain_totals(scored, classifier.domains).values())
    shares = {"good": 0.9, "poor": 0.1}
    rated = mixing.fit_rates(scored, {d: shares.get(d, 0.0) * tokens for d in classifier.domains})
    return rated.withColumn("copies", mixing.copies(F.col("rate"), "doc_id"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, with counts and a digest of the three basic kinds."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint) as n_{k}") for k in secrets.BASE_KINDS]
    digest = F.sha2(secrets.span_list(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.span_list(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in forty shards of near equal size."""
    records = shards.slotted(read_table(spark, data_dir, "documents"))
    slot_map = shards.write_slot_map(records, new_work_dir(spark, "slot-map"), version=1, shards=SHARDS)
    return shards.assign_shards(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents drawn by their likeness to the benchmark texts."""
    ranked = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents that a fifth of all is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    trees = text_classifier.fit_classifier(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_classifier.quality_score(trees)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with its error and that of all vectors with its label."""
    found = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    digits = F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0"))
    return vector_codes.label_errors(found.codes).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(found.codebooks)).alias("codebooks_sha256"),
    )
