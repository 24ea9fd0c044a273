"""Column builders for access-log enrichment: visitor ids, log times, IPv4 numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as they appear in log times.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_LOG_TIME_SHAPE = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"

_IPV4_SHAPE = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def visitor_id(ip: Column, agent: Column) -> Column:
    """Stable 60-bit visitor id: the first 15 hex digits of md5(ip + '|' + agent).

    Equal (address, agent) pairs get equal ids on every run and cluster, and the
    collision rate stays negligible at billions of visitors (a 32-bit hash would
    already collide about a hundred times among a million visitors).
    """
    digest = F.md5(F.concat(ip, F.lit("|"), agent))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def parse_log_time(text: Column) -> Column:
    """UTC instant of a log time such as ``09/Mar/2021:23:30:00 -0800``.

    The written wall time minus its offset; NULL for dates that do not exist
    (31/Apr), out-of-range fields, other month spellings or any other shape.
    """
    well_formed = text.rlike(_LOG_TIME_SHAPE)
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def ipv4_number(ip: Column) -> Column:
    """The 32-bit number of a dotted IPv4 address, NULL for anything else."""
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    valid = ip.rlike(_IPV4_SHAPE)
    for octet in octets:
        valid = valid & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def hour_of_instant(ts: Column) -> Column:
    """UTC hour 0 to 23 of a timestamp, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
