"""Access-log jobs over an input folder holding the log and its lookup tables.

Inputs (Parquet tables in ``data_dir``):

* ``weblog_lines(line_id, log_file, line)``: raw log lines
* ``shop_log_lines``: the same for the log of an online shop
* ``ip_ranges(range_id, ip_start, ip_end, cca2)``: IPv4 ranges with a country code
* ``country_lines(line_no, line)``: the lines of a country CSV file
* ``agent_rules(rule_id, kind, priority, token, family)``: agent labelling rules

Each ``*_report`` function takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that store tables write below ``footprints.session.shared_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footprints import sinks
from footprints.functions.weblog import parse_log_time
from footprints.operators import traffic, visits
from footprints.operators import weblog as ops
from footprints.operators.geo import RangeLookup, broadcast_if_bounded, lookup_range, prefix_table
from footprints.operators.identities import visitor_identities
from footprints.operators.latency import response_times
from footprints.session import file_versions, new_run_dir, shared_dir, spread_small_input
from footprints.sources.access_log import LOG_COLUMNS, LOG_FIELDS, STRICT_PATTERN, parse_access_log
from footprints.sources.country_file import first_country_per_code, parse_country_lines
from footprints.sources.tables import read_table, table_path


def parsed_log(spark: SparkSession, data_dir: str, keep_rejected: bool = False, table: str = "weblog_lines") -> DataFrame:
    """Every raw log line parsed with the strict grammar (lazy)."""
    lines = spread_small_input(read_table(spark, data_dir, table))
    return parse_access_log(lines, keep_rejected=keep_rejected)


def country_codes(spark: SparkSession, data_dir: str):
    """The country file parsed into rows, with the skipped lines."""
    return parse_country_lines(read_table(spark, data_dir, "country_lines"))


# The range lookup is reused by every report of a session: it is built, size-checked and
# cached once for each version of its input files.
_LOOKUPS: dict[tuple, RangeLookup] = {}


def ip_prefixes(spark: SparkSession, data_dir: str, with_countries: bool = True) -> RangeLookup:
    """The broadcastable block lookup built from the range and country tables."""
    versions = (file_versions(spark, table_path(data_dir, name)) for name in ("ip_ranges", "country_lines"))
    key = (spark.sparkContext.applicationId, data_dir, with_countries, *versions)
    if key not in _LOOKUPS:
        countries = first_country_per_code(country_codes(spark, data_dir).rows) if with_countries else None
        tables = prefix_table(read_table(spark, data_dir, "ip_ranges"), countries).cache()
        _LOOKUPS[key] = broadcast_if_bounded(tables)
    return _LOOKUPS[key]


def agent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent rule table."""
    return read_table(spark, data_dir, "agent_rules")


def enriched_requests(spark: SparkSession, data_dir: str, table: str = "weblog_lines") -> DataFrame:
    """The enriched request table as a lazy plan (nothing stored)."""
    parsed = parsed_log(spark, data_dir, table=table)
    return ops.enrich_requests(parsed, ip_prefixes(spark, data_dir), agent_rules(spark, data_dir))


# --- stored tables -----------------------------------------------------------------

@dataclass
class LoadedLog:
    """The stored parsed log with its line counts."""

    table: DataFrame
    total_lines: int
    failed_lines: int


def load_access_log(spark: SparkSession, data_dir: str, table: str = "access_log", path: str | None = None) -> LoadedLog:
    """Parse every line with the strict grammar and store the result as a table.

    Failed lines stay as all-NULL rows with their raw text in ``rejected_line``.
    Returns the stored table and the counts of all lines and of failed lines, which
    are observed while the table is written (no second pass).
    """
    path = path or new_run_dir(spark, "access_log")
    counts = Observation()
    parsed = parsed_log(spark, data_dir, keep_rejected=True).observe(
        counts, F.count(F.lit(1)).alias("total"), F.count_if(~F.col("parsed")).alias("failed")
    )
    stored = sinks.replace_table(parsed, table, path)
    return LoadedLog(stored, int(counts.get["total"]), int(counts.get["failed"]))


def access_log_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored parsed log (sixteen fields and ``parsed``), one row per line."""
    return load_access_log(spark, data_dir).table.select(*LOG_COLUMNS)


def build_request_table(
    spark: SparkSession, data_dir: str, table: str = "access_requests", path: str | None = None
) -> DataFrame:
    """Store the enriched request table, replacing an earlier one; returns it read back."""
    path = path or new_run_dir(spark, "access_requests")
    return sinks.replace_table(enriched_requests(spark, data_dir), table, path)


def audience_reports(spark: SparkSession, data_dir: str, k: int = 10) -> dict[str, DataFrame]:
    """Store the request table, keep it cached while every report reads it, release it.

    Returns the collected reports as small local DataFrames so the cache can go.
    """
    requests = build_request_table(spark, data_dir).cache()
    try:
        reports = {
            "browser_audience": ops.browser_audience(requests, k),
            "os_audience": ops.os_audience(requests, k),
            "country_audience": ops.country_audience(requests),
            "requests_per_hour": ops.requests_per_hour(requests),
        }
        return {name: spark.createDataFrame(df.collect(), df.schema) for name, df in reports.items()}
    finally:
        requests.unpersist()


def access_log_enrich_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched request table and return it read back."""
    return build_request_table(spark, data_dir).select(*ops.ENRICHED_COLUMNS)


# --- one function per report ------------------------------------------------------------

def access_log_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts at each stage, from raw lines to enriched requests, as one row.

    One scan and one aggregate: every line is looked up once, and the distinct
    address counts are distinct aggregates over the same rows.
    """
    located = lookup_range(parsed_log(spark, data_dir), F.col("ip1"), ip_prefixes(spark, data_dir))
    known = F.coalesce(F.col("geo.known_country"), F.lit(False))
    return located.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("parsed")).alias("parsed_lines"),
        F.count_if(F.col("ip1").isNotNull()).alias("client_lines"),
        F.count_distinct(F.col("ip1")).alias("distinct_ips"),
        F.count_distinct(F.when(known, F.col("ip1"))).alias("mapped_ips"),
        F.count_if(known & F.col("agent").isNotNull()).alias("enriched_requests"),
    )


def log_time_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant of every line's log time; NULL for failed lines and bad times."""
    return parsed_log(spark, data_dir).select("line_id", parse_log_time(F.col("datetime")).alias("event_time"))


def distinct_client_ips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client address of a parsed line once."""
    return ops.distinct_client_ips(parsed_log(spark, data_dir))


def country_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country rows (line number, name, alpha-2, alpha-3) from the country file."""
    return country_codes(spark, data_dir).rows


def geolocate_ips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha-2 code of each distinct client address from the range table, or NULL."""
    ips = ops.distinct_client_ips(parsed_log(spark, data_dir))
    return ops.geolocate(ips, ip_prefixes(spark, data_dir, with_countries=False))


def ip_country_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses with a code present in the country file, with alpha-3 code and name."""
    ips = ops.distinct_client_ips(parsed_log(spark, data_dir))
    return ops.ip_country_names(ips, ip_prefixes(spark, data_dir))


def distinct_agents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent string of the log once, NULL included."""
    return ops.distinct_agents(parsed_log(spark, data_dir))


def classify_agents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser and OS family of each distinct agent string."""
    return ops.classify_agents(ops.distinct_agents(parsed_log(spark, data_dir)), agent_rules(spark, data_dir))


def agents_per_browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct agent strings per browser family."""
    return ops.agents_per_browser(classify_agents_report(spark, data_dir))


def request_dimensions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests with their agent labels and country, keeping the logged user field."""
    return ops.request_dimensions(parsed_log(spark, data_dir), ip_prefixes(spark, data_dir), agent_rules(spark, data_dir))


def visitor_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor id and request count of each (address, agent) pair."""
    return ops.visitor_ids(parsed_log(spark, data_dir))


def browser_audience_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top browser families by distinct visitors, from raw log lines."""
    return ops.browser_audience(enriched_requests(spark, data_dir), k)


def os_audience_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top operating-system families by distinct visitors."""
    return ops.os_audience(enriched_requests(spark, data_dir), k)


def os_audience_export_report(
    spark: SparkSession, data_dir: str, path: str | None = None, k: int = 100, table: str = "os_audience_export"
) -> DataFrame:
    """Write the top ``k`` OS families as the headerless CSV table ``table``; return what was written.

    The table's files lie at ``path``, by default one place in the shared folder, and take
    the place of an earlier export there.
    """
    path = path or f"{shared_dir(spark)}/footprints/{table}"
    return sinks.export_csv(ops.os_users_top(enriched_requests(spark, data_dir), k), path, table)


def country_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per alpha-3 country code."""
    return ops.country_audience(enriched_requests(spark, data_dir))


def approx_country_visitors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per country (HyperLogLog)."""
    return ops.approx_country_visitors(enriched_requests(spark, data_dir))


def requests_per_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched requests per UTC hour of day."""
    return ops.requests_per_hour(enriched_requests(spark, data_dir))


def error_rate_by_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """4xx and 5xx shares of the enriched requests per UTC hour and browser family."""
    return ops.error_rate_by_hour(enriched_requests(spark, data_dir))


def preview_requests_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any n rows of the enriched request table."""
    return ops.preview(enriched_requests(spark, data_dir), n)


def visitor_sessions_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every visitor, split at gaps longer than the given minutes."""
    return ops.visitor_sessions(enriched_requests(spark, data_dir), gap_minutes)


def session_summary_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per browser family: sessions, mean requests and duration, share of one-request sessions."""
    return ops.session_summary(enriched_requests(spark, data_dir), gap_minutes)


def visitor_funnel_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visitors of the shop per day, and how many reach product, cart and checkout pages in one session."""
    return visits.visitor_funnel(enriched_requests(spark, data_dir, "shop_log_lines"), gap_minutes)


def referrer_conversion_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of the shop by the site that sent the visitor, and the share that reaches checkout."""
    return visits.referrer_conversion(enriched_requests(spark, data_dir, "shop_log_lines"), gap_minutes)


def visitor_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new visitors who come back in each later week."""
    return visits.visitor_retention(enriched_requests(spark, data_dir))


def page_flow_report(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Where visitors of the shop go next from each page, and where they leave."""
    return visits.page_flow(enriched_requests(spark, data_dir, "shop_log_lines"), gap_minutes)


def response_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and worst response times of each route."""
    return response_times(parsed_log(spark, data_dir))


def visitor_identities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each visitor id, through the member names used to log in."""
    return visitor_identities(parsed_log(spark, data_dir))


def deliver_log_files(spark: SparkSession, lines: DataFrame, data_dir: str, root: str) -> DataFrame:
    """Add whole log files (``line_id, log_file, line``) to the daily traffic stored at ``root``; return it.

    ``data_dir`` holds the lookup tables.
    """
    # the parser carries the line's id along, and with it the file
    named = spread_small_input(lines).select(F.struct("line_id", "log_file").alias("line_id"), "line")
    requests = ops.enrich_requests(parse_access_log(named), ip_prefixes(spark, data_dir), agent_rules(spark, data_dir))
    return traffic.add_requests(requests.withColumn("log_file", F.col("line_id.log_file")), root)


def daily_traffic_report(spark: SparkSession, data_dir: str, deliveries: int = 2, root: str | None = None) -> DataFrame:
    """Deliver the log files in several parts and return the daily traffic table after the last."""
    root = root or f"{new_run_dir(spark, 'daily_traffic')}/data"
    lines = read_table(spark, data_dir, "weblog_lines")
    for part in range(deliveries):
        table = deliver_log_files(spark, lines.where(F.crc32("log_file") % deliveries == part), data_dir, root)
    return table


# --- cross-check SQL (DuckDB) over the same tables, registered as views by name ---------

def _sql_fields() -> str:
    """DuckDB SQL that parses every line with the same strict grammar."""
    pattern = STRICT_PATTERN.replace("'", "''")
    casts = {"int": "INTEGER", "bigint": "BIGINT"}
    names = ", ".join(f"'{name}'" for name, _ in LOG_FIELDS)
    columns = []
    for name, type_name in LOG_FIELDS:
        text = f"g.{name}"
        if type_name in casts:
            text = f"TRY_CAST({text} AS {casts[type_name]})"
        columns.append(f"CASE WHEN ok THEN {text} END AS {name}")
    return (
        "SELECT line_id, " + ", ".join(columns) + ", ok AS parsed FROM ("
        f"SELECT line_id, coalesce(regexp_full_match(line, '{pattern}'), false) AS ok, "
        f"regexp_extract(line, '{pattern}', [{names}]) AS g FROM weblog_lines)"
    )


# Every log line parsed with the strict grammar.
PARSED_LOG_SQL = _sql_fields()

# Each distinct client address of a parsed line.
DISTINCT_CLIENT_IPS_SQL = f"SELECT DISTINCT ip1 AS ip FROM ({PARSED_LOG_SQL}) WHERE ip1 IS NOT NULL"

# Each distinct agent string, NULL included.
DISTINCT_AGENTS_SQL = f"SELECT DISTINCT agent FROM ({PARSED_LOG_SQL})"

# Visitor ids and request counts per (address, agent) pair.
VISITOR_IDS_SQL = (
    "SELECT ip1, agent, ('0x' || substr(md5(ip1 || '|' || agent), 1, 15))::BIGINT AS visitor_id, "
    f"count(*) AS requests FROM ({PARSED_LOG_SQL}) WHERE ip1 IS NOT NULL AND agent IS NOT NULL GROUP BY ip1, agent"
)

# UTC instants of the log times (the month spelling is checked before parsing).
LOG_TIME_PARSE_SQL = (
    "SELECT line_id, CASE WHEN regexp_full_match(datetime, "
    "'[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') "
    "THEN try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z') END AS event_time "
    f"FROM ({PARSED_LOG_SQL})"
)

# Narrowest usable range per distinct client address, by a brute-force BETWEEN join.
GEOLOCATE_IPS_SQL = f"""
WITH ips AS ({DISTINCT_CLIENT_IPS_SQL}),
num AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}')
      AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
      + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
  FROM ips),
hits AS (
  SELECT num.ip, r.cca2,
         row_number() OVER (PARTITION BY num.ip ORDER BY r.ip_end - r.ip_start, r.range_id) AS pick
  FROM num JOIN ip_ranges r ON num.n BETWEEN r.ip_start AND r.ip_end
  WHERE r.cca2 IS NOT NULL AND r.ip_start <= r.ip_end)
SELECT num.ip, hits.cca2 FROM num LEFT JOIN hits ON hits.ip = num.ip AND hits.pick = 1
"""
