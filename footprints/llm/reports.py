"""Corpus jobs over the named input tables: ``(spark, data_dir) -> DataFrame``.

Each applies one operator with production settings to its whole table and returns one
row for each document, with digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footprints.llm import bpe, centroids, fingerprints, neardup, quality, repeats, secrets, sharding, spellings, toxicity, web_archives
from footprints.llm.mixing import mix_sources
from footprints.sources.tables import read_table

SHARDS = 40
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; NULL texts are empty."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, vocabulary_path(), digests_only=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document; copies of a text lie together."""
    return sharding.shard_equal_texts(read_table(spark, data_dir, "documents"), SHARDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix in which small sources weigh more than their size."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc.doc_id", "source", "source_row", "block", "slot", "place")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and the verdict of the current policy for every document."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base-1")).alias("base_failed"), quality.passes("prose-1").alias("kept"), "failures",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).drop("kept")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, on which what was learned from the others is tested."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", toxicity.toxicity_of(spark, model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of those certain by form, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.explode(F.array(secrets.secret_spans(F.col("text")))).alias("spans"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*secrets.CERTAIN))

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in secrets.CERTAIN), F.sha2(written(certain), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for it."""
    found = neardup.near_duplicates(read_table(spark, data_dir, "documents"), likeness=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def fingerprint_resemblance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives and read all records back."""
    records = web_archives.read_records(web_archives.write_archives(read_table(spark, data_dir, "pages")), with_payload=False)
    return records.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "record_id"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid and the spread of the clusters."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", centroids.centroid_digest(F.col("centroid"))).drop("centroid")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent word it may be a variant of."""
    return spellings.spelling_forms(spellings.frequent_words(spellings.words_with_typos(read_table(spark, data_dir, "documents"))))
