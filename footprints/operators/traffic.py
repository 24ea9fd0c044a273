"""Daily requests, visitors and bytes, kept current as log files are delivered.

Two datasets are kept. ``visits`` holds the requests and bytes of each log file, day and
visitor; a file that it knows is not counted again. ``daily`` holds a row for each day and is
made from the visits of the days that a delivery adds to, so late lines correct earlier days
and a visitor in several files counts once. It notes how far it has read the visits: if a
delivery is lost between the two, the next one, even a repeated one, makes up for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.operators.visits import utc_day
from footprints.session import drop_stored, store_table
from footprints.sinks.versions import VersionedDataset

VISITS_SCHEMA = "log_file string, visitor_id bigint, requests bigint, bytes bigint, day date"
DAILY_SCHEMA = "requests bigint, visitors bigint, bytes bigint, day date"


def add_requests(requests: DataFrame, root: str) -> DataFrame:
    """Add the enriched requests of whole log files (with ``log_file``) to the datasets at ``root``.

    Returns the daily table: ``day, requests, visitors, bytes``. Requests without a time are
    not counted.
    """
    spark = requests.sparkSession
    visits = VersionedDataset(spark, f"{root}/visits", "day", VISITS_SCHEMA)
    daily = VersionedDataset(spark, f"{root}/daily", "day", DAILY_SCHEMA)

    known = visits.version()
    day = F.date_from_unix_date(utc_day(F.col("event_time")))
    added = requests.where(F.col("event_time").isNotNull()).groupBy("log_file", "visitor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes")
    )
    added = store_table(added.join(visits.read(known).select("log_file").distinct(), "log_file", "left_anti"), "added-visits")
    if not added.isEmpty():
        known = visits.publish(known, added)
    drop_stored(added)

    current = daily.version()
    days = {folder.split("/")[1] for folder in known.folders[current.notes.get("visit_folders", 0) :]}
    if days:
        changed = visits.read(only=[folder for folder in known.folders if folder.split("/")[1] in days])
        sums = changed.groupBy("day").agg(F.sum("requests").alias("requests"), F.count_distinct("visitor_id").alias("visitors"), F.sum("bytes").alias("bytes"))
        daily.publish(current, sums, {f for f in current.folders if f.split("/")[1] in days}, visit_folders=len(known.folders))
    return daily.read().select("day", "requests", "visitors", "bytes")
