"""Read comment-archive JSON lines with a fixed schema.

Each line should be one JSON object. The scan applies a stated schema instead of
inferring one (inference is a second full pass over the archive), keeps the JSON
type of every field it needs and sets aside lines that are not JSON objects.

Every field is read as a VARIANT, so the parser reports the JSON type it saw:

* text fields (``id``, ``author``, ``subreddit``, ``body``, ``parent_id``,
  ``link_id``) keep their decoded string, and are NULL when absent, null or not a
  string;
* ``score``, ``controversiality`` and ``retrieved_on`` keep JSON integers only;
* ``created_utc`` is epoch seconds from a JSON integer or a string of decimal
  digits (older archives quote it), otherwise NULL;
* ``year`` is the UTC calendar year of ``created_utc``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.functions.json import is_one_json_value
from footprints.functions.calendar import utc_year

TEXT_FIELDS = ["id", "author", "subreddit", "body", "parent_id", "link_id"]
INTEGER_FIELDS = {"score": "bigint", "controversiality": "int", "retrieved_on": "bigint"}

COMMENT_COLUMNS = [
    "record_id", "id", "author", "subreddit", "body", "score", "created_utc",
    "parent_id", "link_id", "controversiality", "retrieved_on", "year",
]

COMMENT_SCHEMA_DDL = (
    "record_id bigint, id string, author string, subreddit string, body string, score bigint, "
    "created_utc bigint, parent_id string, link_id string, controversiality int, "
    "retrieved_on bigint, year int"
)

_MALFORMED = "__malformed_json__"
_READ_FIELDS = TEXT_FIELDS + list(INTEGER_FIELDS) + ["created_utc"]
_JSON_SCHEMA = ", ".join(f"`{name}` variant" for name in _READ_FIELDS) + f", `{_MALFORMED}` string"
# strict JSON: single-quoted strings (accepted by Spark's reader by default) are malformed
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _MALFORMED, "allowSingleQuotes": "false"}


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _text(value: Column) -> Column:
    return F.when(_json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def _integer(value: Column, type_name: str) -> Column:
    # JSON integers of any width report BIGINT; larger ones are decimals and drop out
    return F.when(_json_type(value) == "BIGINT", F.try_variant_get(value, "$", type_name))


def _epoch_seconds(value: Column) -> Column:
    as_text = F.variant_get(value, "$", "string")
    from_digits = F.when(as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
    return (
        F.when(_json_type(value) == "BIGINT", F.variant_get(value, "$", "bigint"))
        .when(_json_type(value) == "STRING", from_digits)
    )


@dataclass
class CommentScan:
    """Typed comments and the quarantined lines that were not JSON objects.

    Both come from ``parsed``: every line, typed, with the raw text kept only for
    lines that are not JSON objects. Persisting it lets a job write both outputs
    while reading and parsing the archive once.
    """

    rows: DataFrame
    quarantine: DataFrame
    parsed: DataFrame


def scan_comment_json(records: DataFrame, raw_col: str = "raw", id_col: str = "record_id") -> CommentScan:
    """Parse ``raw`` JSON text into the typed comment columns (``COMMENT_COLUMNS``)."""
    # Emitted by a generator so that filters on parsed fields (a year, a community)
    # are evaluated on the parsed rows instead of being pushed beneath the parse,
    # which would parse every line twice.
    parsed = records.select(
        F.inline(
            F.array(
                F.struct(
                    F.col(id_col).alias("record_id"),
                    F.col(raw_col).alias("raw"),
                    F.from_json(F.col(raw_col), _JSON_SCHEMA, _JSON_OPTIONS).alias("j"),
                )
            )
        )
    )
    is_object = F.col("j").isNotNull() & F.col(f"j.{_MALFORMED}").isNull() & is_one_json_value(F.col("raw"))
    created = _epoch_seconds(F.col("j.created_utc"))
    typed = parsed.select(
        "record_id",
        *[_text(F.col(f"j.{name}")).alias(name) for name in ["id", "author", "subreddit", "body"]],
        _integer(F.col("j.score"), "bigint").alias("score"),
        created.alias("created_utc"),
        *[_text(F.col(f"j.{name}")).alias(name) for name in ["parent_id", "link_id"]],
        _integer(F.col("j.controversiality"), "int").alias("controversiality"),
        _integer(F.col("j.retrieved_on"), "bigint").alias("retrieved_on"),
        is_object.alias("_is_object"),
        F.when(~is_object, F.col("raw")).alias("_rejected_raw"),
    ).withColumn("year", utc_year(F.col("created_utc")))
    return split_scan(typed)


def split_scan(parsed: DataFrame) -> CommentScan:
    """Comments and quarantine of a scan's ``parsed`` lines, which may have been stored in between."""
    rows = parsed.where(F.col("_is_object")).select(*COMMENT_COLUMNS)
    quarantine = parsed.where(~F.col("_is_object")).select("record_id", F.col("_rejected_raw").alias("raw"))
    return CommentScan(rows=rows, quarantine=quarantine, parsed=parsed)


def comment_lines_from_files(spark, path: str) -> DataFrame:
    """``record_id, archive, raw`` for every line of the JSON files below ``path``.

    Plain and bzip2-compressed files are both read by Spark's text source (bzip2 is
    splittable, so one large archive still spreads over many tasks). ``record_id``
    is unique within one read; ``archive`` is the file name.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("archive"),
        F.col("value").alias("raw"),
    )
