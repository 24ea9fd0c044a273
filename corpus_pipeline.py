"""Turn a table of documents into token ids for training, stage by stage.

Every stage gets what the one before it kept: toxic documents go, one document of each
group of near copies stays, secrets are cut out of the texts, sources are interleaved at
their target weights, and texts become token ids. The order of the mix is the order of the rows in
the stored files; as readers may take files in any order, the last stage writes it out as a
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footprints.llm import bpe, mixing, neardup, secrets, toxicity
from footprints.llm.reports import vocabulary_path
from footprints.session import store_table
from footprints.sources.tables import read_table

NEAR_COPY = 80  # percent of their shingles that near copies share


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by the labels of the data folder."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(spark, model, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows, one."""
    kept = neardup.near_duplicates(docs, likeness=NEAR_COPY).where("kept").select("row_key").distinct()
    packed = docs.select(neardup.row_key("doc_id", "text").alias("row_key"), F.struct("*").alias("doc"))
    return packed.join(kept, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders instead of secrets."""
    clean = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order in which training should read them."""
    return mixing.mix_sources(docs).orderBy("place").select("doc.*")


def stored_place(docs: DataFrame) -> DataFrame:
    """Add ``place``: 0, 1, 2 ... in the order in which the rows of a Parquet table were written."""
    name = F.col("_metadata.file_name")
    files = docs.groupBy(name.alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    # numbers of the writing task and of its file; the name between them is random
    written = [F.regexp_extract("_file", p, 1).try_cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*written, "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))  # a row for each file
    found = docs.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row")).join(F.broadcast(starts), "_file")
    return found.withColumn("place", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its ``place`` in the order for training."""
    return bpe.encode_texts(stored_place(docs).select("place", "doc_id", "source", "text"), vocabulary_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", cut_secrets),
    ("source_mix", order_by_mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
