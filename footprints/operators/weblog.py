"""Access-log operators: key lists, lookups, the enriched request table and reports.

The enriched request table is built without joining the fact rows to anything
large: the country comes from a broadcast prefix lookup (see ``operators.geo``),
the agent labels from rule expressions (``operators.agents``) and the
visitor id and UTC time are column expressions. The only shuffles in the reports
are their own aggregations, which Spark combines map-side first, so a crawler that
sends a third of all requests adds no hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprints.functions.weblog import hour_of_instant, parse_log_time, visitor_id
from footprints.operators.agents import add_families
from footprints.operators.geo import RangeLookup, lookup_range

ENRICHED_COLUMNS = [
    "line_id", "visitor_id", "cca3", "event_time", "browser_family", "os_family",
    "endpoint", "referrer", "method", "response_code", "content_size",
]

ENRICHED_SCHEMA_DDL = (
    "line_id bigint, visitor_id bigint, cca3 string, event_time timestamp, browser_family string, "
    "os_family string, endpoint string, referrer string, method string, response_code int, content_size bigint"
)


# --- key lists -------------------------------------------------------------------

def distinct_client_ips(parsed: DataFrame) -> DataFrame:
    """Each client address (``ip1``) of a parsed line once, as column ``ip``."""
    return parsed.where(F.col("ip1").isNotNull()).select(F.col("ip1").alias("ip")).distinct()


def distinct_agents(parsed: DataFrame) -> DataFrame:
    """Each agent string once; failed lines contribute one NULL agent."""
    return parsed.select("agent").distinct()


# --- lookups ---------------------------------------------------------------------

def geolocate(ips: DataFrame, prefixes: RangeLookup, ip_col: str = "ip") -> DataFrame:
    """``ip, cca2``: the code of the narrowest usable range holding each address."""
    located = lookup_range(ips, F.col(ip_col), prefixes)
    return located.select(F.col(ip_col).alias("ip"), F.col("geo.cca2").alias("cca2"))


def ip_country_names(ips: DataFrame, prefixes: RangeLookup, ip_col: str = "ip") -> DataFrame:
    """``ip, cca2, cca3, cn`` for addresses whose resolved code is in the country file."""
    located = lookup_range(ips, F.col(ip_col), prefixes)
    return located.where(F.col("geo.known_country")).select(
        F.col(ip_col).alias("ip"),
        F.col("geo.cca2").alias("cca2"),
        F.col("geo.cca3").alias("cca3"),
        F.col("geo.cn").alias("cn"),
    )


def classify_agents(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """``agent, browser_family, os_family`` for each agent row."""
    return add_families(agents.select("agent"), F.col("agent"), rules)


def agents_per_browser(classified: DataFrame) -> DataFrame:
    """Number of distinct agent strings (not requests) per browser family."""
    return classified.groupBy("browser_family").agg(F.count(F.lit(1)).alias("agents"))


def visitor_ids(parsed: DataFrame) -> DataFrame:
    """``ip1, agent, visitor_id, requests`` per distinct (address, agent) pair."""
    pairs = parsed.where(F.col("ip1").isNotNull() & F.col("agent").isNotNull())
    counted = pairs.groupBy("ip1", "agent").agg(F.count(F.lit(1)).alias("requests"))
    return counted.select("ip1", "agent", visitor_id(F.col("ip1"), F.col("agent")).alias("visitor_id"), "requests")


# --- the enriched request table ----------------------------------------------------

def _resolved_requests(parsed: DataFrame, prefixes: RangeLookup, rules: DataFrame) -> DataFrame:
    """Parsed requests with a known agent and a client address in a known country.

    Lines that failed the grammar have no address and find no range, so the one
    filter after the lookup drops them too; the agent test is kept for inputs that
    come from elsewhere.
    """
    located = lookup_range(parsed, F.col("ip1"), prefixes)
    kept = located.where(F.col("geo.known_country") & F.col("agent").isNotNull())
    return add_families(kept, F.col("agent"), rules)


def request_dimensions(parsed: DataFrame, prefixes: RangeLookup, rules: DataFrame) -> DataFrame:
    """Requests joined to their agent labels and country, keeping the logged user."""
    return _resolved_requests(parsed, prefixes, rules).select(
        "line_id",
        "userid",
        F.col("geo.cca3").alias("cca3"),
        "datetime",
        "browser_family",
        "os_family",
        "endpoint",
        "referrer",
        "method",
        "responsecode",
        "contentsize",
    )


def enrich_requests(parsed: DataFrame, prefixes: RangeLookup, rules: DataFrame) -> DataFrame:
    """The enriched request table (``ENRICHED_COLUMNS``), one row per kept line."""
    return _resolved_requests(parsed, prefixes, rules).select(
        "line_id",
        visitor_id(F.col("ip1"), F.col("agent")).alias("visitor_id"),
        F.col("geo.cca3").alias("cca3"),
        parse_log_time(F.col("datetime")).alias("event_time"),
        "browser_family",
        "os_family",
        "endpoint",
        "referrer",
        "method",
        F.col("responsecode").alias("response_code"),
        F.col("contentsize").alias("content_size"),
    )


# --- reports ------------------------------------------------------------------------

def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition ever move; the rank is numbered on those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def browser_audience(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` browser families by distinct visitors, with their request counts."""
    agg = enriched.groupBy("browser_family").agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count(F.lit(1)).alias("requests")
    )
    top = ranked_top(agg, k, [F.col("visitors").desc(), F.col("browser_family").asc()])
    return top.select("rank", "browser_family", "visitors", "requests")


def os_audience(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` operating-system families by distinct visitors."""
    agg = enriched.groupBy("os_family").agg(F.count_distinct("visitor_id").alias("visitors"))
    top = ranked_top(agg, k, [F.col("visitors").desc(), F.col("os_family").asc()])
    return top.select("rank", "os_family", "visitors")


def os_users_top(enriched: DataFrame, k: int = 100) -> DataFrame:
    """``os_family, users`` (32-bit) for the first ``k`` families by distinct visitors."""
    agg = enriched.groupBy("os_family").agg(F.count_distinct("visitor_id").alias("users"))
    top = agg.orderBy(F.col("users").desc(), F.col("os_family").asc()).limit(k)
    return top.select("os_family", F.col("users").cast("int").alias("users"))


def country_audience(enriched: DataFrame) -> DataFrame:
    """Distinct visitors per alpha-3 country code, unsorted and unlimited."""
    return enriched.groupBy("cca3").agg(F.count_distinct("visitor_id").alias("visitors"))


def approx_country_visitors(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct visitors per country estimated with HyperLogLog++ in bounded memory.

    ``rsd`` 0.02 keeps three standard errors near 6%, inside a 10% error budget,
    with about 6 KB of sketch per country.
    """
    return enriched.groupBy("cca3").agg(F.approx_count_distinct("visitor_id", rsd).alias("approx_visitors"))


def requests_per_hour(enriched: DataFrame) -> DataFrame:
    """Requests per UTC hour of day; a NULL time forms its own row."""
    return enriched.groupBy(hour_of_instant(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def error_rate_by_hour(enriched: DataFrame) -> DataFrame:
    """Share of client (4xx) and server (5xx) errors per UTC hour and browser family."""
    code = F.col("response_code")
    return enriched.groupBy(hour_of_instant(F.col("event_time")).alias("hour"), "browser_family").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.when(code.between(400, 499), 1.0).otherwise(0.0)).alias("client_error_share"),
        F.avg(F.when(code.between(500, 599), 1.0).otherwise(0.0)).alias("server_error_share"),
    )


def preview(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return enriched.limit(n)


def visitor_sessions(enriched: DataFrame, gap_minutes: int = 30, carry: tuple[str, ...] = ()) -> DataFrame:
    """Split each visitor's requests into sessions at gaps longer than ``gap_minutes``.

    Time is cut into buckets as long as the gap, so requests of one bucket always share
    a session. They are summed up first, before any shuffle; what reaches the window over
    a visitor is one row for each bucket with requests, however many a crawler sends. A
    bucket starts a session when its first request comes more than the gap after the last
    one before it (a gap of exactly ``gap_minutes`` stays inside).

    ``carry`` names columns that are constant per visitor (such as its browser family);
    they are kept in the output.
    """
    gap = gap_minutes * 60 * 1_000_000
    time = F.unix_micros("event_time")
    buckets = enriched.where(F.col("event_time").isNotNull()).groupBy(
        "visitor_id", *carry, F.floor(time / F.lit(max(gap, 1))).alias("bucket")
    ).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("visitor_id").orderBy("bucket")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    numbered = buckets.withColumn("starts", starts.cast("long")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("visitor_id", *carry, "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").alias("requests"),
    ).drop("session").select("visitor_id", "session_start", "session_end", "requests", *carry)


def session_summary(enriched: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per browser family: count, mean requests and duration, single-request share.

    A visitor id is one (address, agent) pair, so each visitor has one browser
    family; it is carried through the session computation, with no join back.
    """
    sessions = visitor_sessions(enriched, gap_minutes, carry=("browser_family",))
    durations = sessions.select(
        "browser_family",
        "requests",
        (F.unix_micros("session_end") - F.unix_micros("session_start")).cast("double").alias("_us"),
    )
    return durations.groupBy("browser_family").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        (F.avg("_us") / 1_000_000).alias("avg_duration_seconds"),
        F.avg(F.when(F.col("requests") == 1, 1.0).otherwise(0.0)).alias("single_request_share"),
    )
