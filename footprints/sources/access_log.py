"""Parse raw web-server access-log lines into sixteen typed fields.

The line format is the extended combined log with a duration and four forwarded
addresses::

    LB IDENTD USER [dd/MMM/yyyy:HH:mm:ss +zzzz]  "METHOD PATH PROTOCOL" CODE SIZE
    "REFERRER" "AGENT" DURATION "IP1, IP2, IP3, IP4"

The first field is the load balancer; ``ip1`` is the client. A line that does not
match the whole grammar keeps its ``line_id`` but gets NULL in all sixteen fields,
mirroring how a regex row format treats a mismatch, and ``parsed`` is false.

Parsing costs one regex match per line: a ``regexp_replace`` rewrites a matching
line into its groups joined by a separator, which ``split`` takes apart again, all
inside whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The strict grammar. `.` is written as `[^\n]` and the end anchor as `\z` so the
# pattern means the same in Java as in RE2/Python: any character but a newline,
# and the true end of the text (Java's `$` would also accept a trailing newline).
STRICT_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\]  "(\S+) (\S+) (\S+)" (\d{3}) (\d+) '
    r'"([^\n]*)" "([^\n]*)" (\S+) "(\S+), (\S+), (\S+), (\S+)"\z'
)

# Lenient grammar: the short common form with one space after the time and an
# optional tail (referrer, agent, duration, forwarded addresses). Missing parts are
# NULL and the client address falls back to the first field.
LENIENT_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] {1,2}"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)'
    r'(?: "([^\n]*)" "([^\n]*)"(?: (\S+))?(?: "(\S+), (\S+), (\S+), (\S+)")?)?\s*\z'
)

# Output fields in group order, with their types.
LOG_FIELDS = [
    ("ipaddress", "string"),
    ("clientidentd", "string"),
    ("userid", "string"),
    ("datetime", "string"),
    ("method", "string"),
    ("endpoint", "string"),
    ("protocol", "string"),
    ("responsecode", "int"),
    ("contentsize", "bigint"),
    ("referrer", "string"),
    ("agent", "string"),
    ("duration", "string"),
    ("ip1", "string"),
    ("ip2", "string"),
    ("ip3", "string"),
    ("ip4", "string"),
]

LOG_COLUMNS = ["line_id"] + [name for name, _ in LOG_FIELDS] + ["parsed"]


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    # out-of-range numbers become NULL instead of failing the job
    return text.try_cast(type_name)


# Fields are joined with this separator by one regexp_replace and split apart again;
# lines that already contain it take the per-field extraction path instead.
_SEPARATOR = "\u0001"
_JOINED = _SEPARATOR.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def _typed_fields(matched: Column, texts: dict[str, Column]) -> list[Column]:
    return [F.when(matched, _typed(texts[name], type_name)).alias(name) for name, type_name in LOG_FIELDS]


def _lenient_fields(line: Column) -> list[Column]:
    matched = F.coalesce(line.rlike(LENIENT_PATTERN), F.lit(False))
    texts = {}
    for group, (name, _) in enumerate(LOG_FIELDS, start=1):
        text = F.regexp_extract(line, LENIENT_PATTERN, group)
        text = F.when(text != "", text)
        if name == "contentsize":
            text = F.when(text != "-", text)
        texts[name] = text
    # the short form has no forwarded addresses: the client is the first field
    texts["ip1"] = F.coalesce(texts["ip1"], texts["ipaddress"])
    return _typed_fields(matched, texts) + [matched.alias("parsed")]


def parse_access_log(
    lines: DataFrame,
    line_col: str = "line",
    id_col: str = "line_id",
    lenient: bool = False,
    keep_rejected: bool = False,
) -> DataFrame:
    """One row per input line: ``line_id``, the sixteen log fields and ``parsed``.

    With ``keep_rejected`` the raw text of lines that fail the grammar is kept in a
    ``rejected_line`` column beside their NULL fields (NULL for parsed lines).

    The strict grammar costs one regex match per line: ``regexp_replace`` with the
    anchored pattern rewrites a matching line into its sixteen groups joined by a
    separator and leaves any other line unchanged. A changed text therefore means a
    match (a matching line starts with a non-space field followed by a space, which
    the rewritten text cannot reproduce). The rewrite is computed in its own step,
    so Catalyst evaluates it once and keeps each step small enough for whole-stage
    code generation.
    """
    line = F.col(line_col)
    if lenient:
        parsed = lines.select(F.col(id_col).alias("line_id"), *_lenient_fields(line), line.alias("_line"))
    else:
        # Emitted by a generator: filters on parsed fields cannot be pushed beneath
        # it, so the rewrite runs once per line (never again inside a pushed-down
        # filter) and after any spreading of the input across tasks.
        joined = lines.select(
            F.inline(
                F.array(
                    F.struct(
                        F.col(id_col).alias("line_id"),
                        line.alias("_line"),
                        F.regexp_replace(line, STRICT_PATTERN, _JOINED).alias("_joined"),
                    )
                )
            )
        )
        split = joined.select(
            "line_id",
            "_line",
            F.coalesce(F.col("_joined") != F.col("_line"), F.lit(False)).alias("parsed"),
            F.split("_joined", _SEPARATOR, -1).alias("_parts"),
            (F.instr("_line", _SEPARATOR) == 0).alias("_plain"),
        )
        texts = {
            name: F.when(F.col("_plain"), F.get("_parts", i)).otherwise(
                F.regexp_extract("_line", STRICT_PATTERN, i + 1)
            )
            for i, (name, _) in enumerate(LOG_FIELDS)
        }
        parsed = split.select("line_id", *_typed_fields(F.col("parsed"), texts), "parsed", "_line")
    if keep_rejected:
        parsed = parsed.withColumn("rejected_line", F.when(~F.col("parsed"), F.col("_line")))
    return parsed.drop("_line")
