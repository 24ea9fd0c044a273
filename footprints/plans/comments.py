"""Comment-archive jobs over an input folder holding ``comment_records``.

``comment_records(record_id, archive, raw)`` holds one JSON line of the monthly
archives per row. Jobs that write data (the Parquet conversion, the per-year
layout, the stored weekday-by-hour table) write below the shared folder named by
``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footprints import sinks
from footprints.operators import comments as ops
from footprints.operators import networks, reshape, topics
from footprints.session import drop_stored, file_versions, new_run_dir, path_exists, shared_dir, spread_small_input, store_table
from footprints.sinks.versions import VersionedDataset, merge_rows
from footprints.sources import partitioned
from footprints.sources.comments import (
    COMMENT_COLUMNS,
    COMMENT_SCHEMA_DDL,
    CommentScan,
    comment_lines_from_files,
    scan_comment_json,
    split_scan,
)
from footprints.sources.files import dataset_bytes_at, list_files
from footprints.sources.tables import read_table, table_path


def comment_scan(spark: SparkSession, data_dir: str) -> CommentScan:
    """The comment archive scanned with the fixed schema, with its quarantine."""
    return scan_comment_json(spread_small_input(read_table(spark, data_dir, "comment_records")))


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comments of the archive (lazy)."""
    return comment_scan(spark, data_dir).rows


# --- conversion and layout -----------------------------------------------------------

@dataclass
class Conversion:
    """Result of a JSON to Parquet conversion."""

    path: str
    input_bytes: int
    output_bytes: int
    quarantined: int


def convert_to_parquet(
    spark: SparkSession, data_dir: str, target: str, quarantine_path: str | None = None
) -> Conversion:
    """Rewrite the JSON archive as gzip Parquet at ``target``, which must not exist.

    Lines that are not JSON objects go to ``quarantine_path`` (record_id, raw).
    Reports the input and output byte totals.
    """
    scan = comment_scan(spark, data_dir)
    quarantined = 0
    # decompressing and parsing the archive is the expensive part: do it once for both outputs
    if quarantine_path:
        scan.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_new_parquet(scan.rows, target, compression="gzip")
        if quarantine_path:
            observed = Observation()
            scan.quarantine.observe(observed, F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(
                quarantine_path
            )
            quarantined = int(observed.get["lines"])
    finally:
        scan.parsed.unpersist()
    return Conversion(
        path=target,
        input_bytes=dataset_bytes_at(spark, table_path(data_dir, "comment_records")),
        output_bytes=dataset_bytes_at(spark, target),
        quarantined=quarantined,
    )


def comment_json_to_parquet_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert to a fresh gzip Parquet dataset and return the written rows."""
    run = new_run_dir(spark, "comments_parquet")
    target = target or f"{run}/data"
    convert_to_parquet(spark, data_dir, target, quarantine_path=f"{run}/quarantine")
    return spark.read.schema(COMMENT_SCHEMA_DDL).parquet(target).select(*COMMENT_COLUMNS)


@dataclass
class FolderConversion:
    """Result of converting a folder: a receipt for each file, and the bytes before and after."""

    receipts: DataFrame
    input_bytes: int
    output_bytes: int


def convert_archive_folder(spark: SparkSession, folder: str, target: str, quarantine_path: str) -> FolderConversion:
    """Convert all JSON archives of a folder, such as bzip2 files, into gzip Parquet at ``target``.

    ``target`` must not exist. Lines that are not one JSON object go to ``quarantine_path``
    (archive, raw). The archives are unpacked and parsed once: the typed lines are stored in
    the shared folder, from which the dataset, the quarantine and the receipts (``archive,
    lines, comments, quarantined``) are made. Archives without lines have a receipt too.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"target already exists: {target}")
    # the archive takes the place of the record id, which lines of a file don't have
    parsed = store_table(scan_comment_json(comment_lines_from_files(spark, folder), id_col="archive").parsed, "archive-lines")
    scan = split_scan(parsed)
    sinks.write_new_parquet(scan.rows.drop("record_id"), target, compression="gzip")
    scan.quarantine.withColumnRenamed("record_id", "archive").write.parquet(quarantine_path)
    counts = parsed.groupBy(F.col("record_id").alias("archive")).agg(F.count(F.lit(1)).alias("lines"), F.count_if("_is_object").alias("comments"))
    files = list_files(spark, folder).select(F.col("name").alias("archive"))
    receipts = files.join(counts, "archive", "left").na.fill(0).withColumn("quarantined", F.col("lines") - F.col("comments"))
    receipts = store_table(receipts, "archive-receipts")
    drop_stored(parsed)
    return FolderConversion(receipts, dataset_bytes_at(spark, folder), dataset_bytes_at(spark, target))


def merge_archives(spark: SparkSession, records: DataFrame, root: str) -> VersionedDataset:
    """Merge delivered archive lines (``record_id, archive, raw``) into the comments stored by year at ``root``.

    Each comment id is kept once, in its latest crawl; see ``sinks.versions.merge_rows``.
    """
    stored = VersionedDataset(spark, root, "year", COMMENT_SCHEMA_DDL)
    merge_rows(stored, scan_comment_json(spread_small_input(records)).rows, "id", F.struct("retrieved_on", "record_id"))
    return stored


def comment_archive_merge_report(spark: SparkSession, data_dir: str, deliveries: int = 2, root: str | None = None) -> DataFrame:
    """Deliver the archives in several parts, merge each into the stored comments and return these."""
    root = root or f"{new_run_dir(spark, 'merged_comments')}/data"
    records = read_table(spark, data_dir, "comment_records")
    for part in range(deliveries):
        stored = merge_archives(spark, records.where(F.crc32("archive") % deliveries == part), root)
    return stored.read().select(*COMMENT_COLUMNS)


def write_by_year(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the comments as one ``year=YYYY`` directory per UTC year at ``root``."""
    sinks.write_partitioned(comments(spark, data_dir), root, "year")


def partitioned_copy(spark: SparkSession, data_dir: str) -> str:
    """Root of the year-partitioned comments of a folder, written when its files have changed.

    The copy lies in the shared folder under a name made from the versions of the input
    files, so later reads, also by other applications, open only the years they ask for.
    """
    versions = file_versions(spark, table_path(data_dir, "comment_records"))
    root = f"{shared_dir(spark)}/footprints/comments_by_year/{hashlib.sha1(repr(versions).encode()).hexdigest()}"
    if not path_exists(spark, f"{root}/_SUCCESS"):
        write_by_year(spark, data_dir, root)
    return root


def comment_year_partitioning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one directory per UTC year and return the dataset read back."""
    root = f"{new_run_dir(spark, 'comments_by_year')}/data"
    write_by_year(spark, data_dir, root)
    return partitioned.read_partitioned(spark, root, COMMENT_SCHEMA_DDL).select(*COMMENT_COLUMNS)


def comment_year_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view per year and one for all years; return their row counts."""
    root = partitioned_copy(spark, data_dir)
    return partitioned.register_year_views(spark, root, "comments", COMMENT_SCHEMA_DDL)


def read_one_year_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """The comments of one year, read from its partition only."""
    root = partitioned_copy(spark, data_dir)
    return partitioned.read_year(spark, root, year, COMMENT_SCHEMA_DDL).select(*COMMENT_COLUMNS)


def comment_years_union_report(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2010, 2011, 2012)
) -> DataFrame:
    """The comments of the listed years, stacked from single-year reads."""
    root = partitioned_copy(spark, data_dir)
    return partitioned.read_years(spark, root, list(years), COMMENT_SCHEMA_DDL).select(*COMMENT_COLUMNS)


# --- reports ----------------------------------------------------------------------------

def comment_json_scan_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed comments of the archive, one row per JSON object line.

    The scan is stored at ``path``, by default in a new folder: comments in the directory
    ``accepted=true``, and lines that are not JSON objects (record_id, raw) in
    ``accepted=false``. The archive is parsed once for both.
    """
    path = path or f"{new_run_dir(spark, 'comment_scan')}/data"
    parsed = comment_scan(spark, data_dir).parsed
    parsed.withColumnsRenamed({"_is_object": "accepted", "_rejected_raw": "raw"}).write.partitionBy("accepted").parquet(path)
    return spark.read.schema(f"{COMMENT_SCHEMA_DDL}, accepted boolean").parquet(path).where("accepted").select(*COMMENT_COLUMNS)


def comments_per_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per UTC year."""
    return ops.comments_per_year(comments(spark, data_dir))


def comments_per_weekday_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Comments per UTC weekday of one year."""
    return ops.comments_per_weekday(comments(spark, data_dir), year)


def high_score_by_day_hour_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Comments scoring at least 1000 per Pacific weekday and hour of one year."""
    return ops.high_score_by_day_hour(comments(spark, data_dir), year)


def activity_by_day_hour_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """All comments of one year per Pacific weekday and hour."""
    return ops.activity_by_day_hour(comments(spark, data_dir), year)


def popular_posts_table_report(
    spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None, year: int = 2014
) -> DataFrame:
    """Store the high-score weekday-by-hour counts once as a Parquet table at a path.

    When the table exists it is left untouched and its rows are returned. Without an
    explicit name, the name is derived from the input folder and the path from the
    name and the application, so reruns over the same input in one application find
    the table they created.
    """
    if table is None:
        digest = hashlib.sha1(f"{data_dir}|{year}".encode()).hexdigest()[:12]
        table = f"popular_posts_{year}_{digest}"
    if spark.catalog.tableExists(table):
        return spark.table(table)
    if path is None:
        app = spark.sparkContext.applicationId
        path = f"{shared_dir(spark)}/footprints/popular_posts/{app}/{table}"
    grid = ops.high_score_by_day_hour(comments(spark, data_dir), year).select("day", "hour", "score_gt_1k")
    return sinks.create_table_once(grid, table, path)


def high_score_matrix_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """The high-score counts as a 7 x 24 weekday-by-hour matrix."""
    return reshape.day_hour_matrix(ops.high_score_by_day_hour(comments(spark, data_dir), year), "score_gt_1k")


def unpivot_measures_report(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """The weekday-by-hour table melted into one row per measure."""
    grid = ops.high_score_by_day_hour(comments(spark, data_dir), year)
    return reshape.unpivot_measures(grid, ["day", "hour"], ["score_gt_1k"])


def length_by_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean body length, its standard error and the count per score, 2010 to 2012."""
    return ops.length_by_score(comments(spark, data_dir))


def top_communities_report(spark: SparkSession, data_dir: str, year: int = 2014, k: int = 20) -> DataFrame:
    """The 20 communities with the most comments in one year."""
    return ops.top_communities(comments(spark, data_dir), year, k)


def top_communities_by_year_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 most active communities of every year."""
    return ops.top_communities_by_year(comments(spark, data_dir), k)


def reply_rate_by_controversy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rates of controversial and other comments."""
    return ops.reply_rate_by_controversy(comments(spark, data_dir))


def reply_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a comment to its first reply, per community and year."""
    return ops.reply_latency(comments(spark, data_dir))


def comment_thread_depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top-level ancestor of every comment."""
    return ops.thread_depth(comments(spark, data_dir))


def conversation_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, authors, depth and duration of the conversation under each post."""
    return ops.conversation_summary(comments(spark, data_dir))


def author_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every author in the network of who replies to whom."""
    return networks.author_influence(networks.reply_network(comments(spark, data_dir)))


def community_overlap_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The communities whose authors overlap most with those of each community."""
    return networks.community_overlap(comments(spark, data_dir), k)


def approx_comment_length_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile body length per community."""
    return ops.approx_length_quantiles(comments(spark, data_dir))


def approx_community_authors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per community."""
    return ops.approx_community_authors(comments(spark, data_dir))



def community_topics_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Topic mixture of every community, from LDA over all comment bodies."""
    return topics.community_topics(comments(spark, data_dir), k)


def author_topics_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Topic mixture of every author, from LDA over all comment bodies."""
    return topics.author_topics(comments(spark, data_dir), k)


def topic_terms_report(spark: SparkSession, data_dir: str, k: int = 10, terms: int = 10) -> DataFrame:
    """The strongest vocabulary terms of each topic learned from all comment bodies."""
    return topics.fit_topics(comments(spark, data_dir), k).topic_terms(terms)


def community_recommendations_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top communities per author from implicit-feedback ALS over who commented where."""
    return topics.community_recommendations(comments(spark, data_dir), k)


# --- cross-check SQL (DuckDB) over the same tables, registered as views by name ---------

# Typed comments: JSON types are checked with json_type, so '12' is not a score.
COMMENT_JSON_SCAN_SQL = """
SELECT record_id, id, author, subreddit, body, score, created_utc, parent_id, link_id, controversiality,
       retrieved_on,
       CASE WHEN created_utc BETWEEN -62135596800 AND 253402300799
            THEN year(make_timestamp(created_utc * 1000000)) END AS year
FROM (
  SELECT record_id,
    CASE WHEN json_type(raw, '$.id') = 'VARCHAR' THEN raw ->> '$.id' END AS id,
    CASE WHEN json_type(raw, '$.author') = 'VARCHAR' THEN raw ->> '$.author' END AS author,
    CASE WHEN json_type(raw, '$.subreddit') = 'VARCHAR' THEN raw ->> '$.subreddit' END AS subreddit,
    CASE WHEN json_type(raw, '$.body') = 'VARCHAR' THEN raw ->> '$.body' END AS body,
    CASE WHEN json_type(raw, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.score' AS BIGINT) END AS score,
    CASE WHEN json_type(raw, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw ->> '$.created_utc' AS BIGINT)
         WHEN json_type(raw, '$.created_utc') = 'VARCHAR' AND regexp_full_match(raw ->> '$.created_utc', '[0-9]+')
         THEN TRY_CAST(raw ->> '$.created_utc' AS BIGINT) END AS created_utc,
    CASE WHEN json_type(raw, '$.parent_id') = 'VARCHAR' THEN raw ->> '$.parent_id' END AS parent_id,
    CASE WHEN json_type(raw, '$.link_id') = 'VARCHAR' THEN raw ->> '$.link_id' END AS link_id,
    CASE WHEN json_type(raw, '$.controversiality') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(raw ->> '$.controversiality' AS INTEGER) END AS controversiality,
    CASE WHEN json_type(raw, '$.retrieved_on') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(raw ->> '$.retrieved_on' AS BIGINT) END AS retrieved_on
  FROM comment_records
  WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
)
"""

# Comments per UTC year.
COMMENTS_PER_YEAR_SQL = f"SELECT year, count(*) AS comments FROM ({COMMENT_JSON_SCAN_SQL}) GROUP BY year"

# Comments per UTC weekday of 2014 (DuckDB numbers Sunday 0).
COMMENTS_PER_WEEKDAY_SQL = f"""
SELECT dayname(make_timestamp(created_utc * 1000000)) AS day,
       CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS INTEGER) AS day_no, count(*) AS comments
FROM ({COMMENT_JSON_SCAN_SQL}) WHERE year = 2014 GROUP BY ALL
"""

_PACIFIC_CELLS = f"""
SELECT strftime(t, '%A') AS day, strftime(t, '%-I %p') AS hour, CAST(dayofweek(t) + 1 AS INTEGER) AS day_no,
       CAST(hour(t) AS INTEGER) AS hour_no, score
FROM (SELECT timezone('America/Los_Angeles', to_timestamp(created_utc)) AS t, score
      FROM ({COMMENT_JSON_SCAN_SQL}) WHERE year = 2014)
"""

# Comments of 2014 scoring at least 1000 per Pacific weekday and hour (zero cells kept).
HIGH_SCORE_BY_DAY_HOUR_SQL = (
    f"SELECT day, hour, day_no, hour_no, count(*) FILTER (WHERE score >= 1000) AS score_gt_1k "
    f"FROM ({_PACIFIC_CELLS}) GROUP BY ALL"
)

# All comments of 2014 per Pacific weekday and hour.
ACTIVITY_BY_DAY_HOUR_SQL = f"SELECT day, hour, day_no, hour_no, count(*) AS comments FROM ({_PACIFIC_CELLS}) GROUP BY ALL"

# Mean length, standard error and count per score, 2010 to 2012, scores -200 to 2000.
LENGTH_BY_SCORE_SQL = f"""
SELECT score, avg(length(body)) AS avg_comment_length,
       stddev_samp(length(body)) / sqrt(count(score)) AS se_comment_length, count(score) AS num_comments
FROM ({COMMENT_JSON_SCAN_SQL})
WHERE year IN (2010, 2011, 2012) AND score BETWEEN -200 AND 2000 GROUP BY score
"""

# The 20 most active communities of 2014.
TOP_COMMUNITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_comments DESC, subreddit ASC NULLS FIRST) AS INTEGER) AS rank,
       subreddit, num_comments
FROM (SELECT subreddit, count(*) AS num_comments FROM ({COMMENT_JSON_SCAN_SQL}) WHERE year = 2014 GROUP BY subreddit)
QUALIFY rank <= 20
"""

# The 20 most active communities of every year.
TOP_COMMUNITIES_BY_YEAR_SQL = f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY num_comments DESC, subreddit ASC NULLS FIRST) AS INTEGER)
       AS rank, subreddit, num_comments
FROM (SELECT year, subreddit, count(*) AS num_comments FROM ({COMMENT_JSON_SCAN_SQL})
      WHERE year IS NOT NULL GROUP BY year, subreddit)
QUALIFY rank <= 20
"""

# Reply rates by controversiality over the newest copy of each comment id.
REPLY_RATE_BY_CONTROVERSY_SQL = f"""
WITH latest AS (
  SELECT * FROM ({COMMENT_JSON_SCAN_SQL}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, record_id DESC) = 1),
replies AS (
  SELECT substr(parent_id, 4) AS id, count(*) AS replies FROM latest WHERE parent_id LIKE 't1\\_%' ESCAPE '\\'
  GROUP BY 1)
SELECT controversiality, count(*) AS comments, count(*) FILTER (WHERE replies > 0) AS replied,
       count(*) FILTER (WHERE replies > 0) / count(*) AS reply_rate, coalesce(sum(replies), 0) / count(*) AS avg_replies
FROM latest LEFT JOIN replies USING (id) GROUP BY controversiality
"""
