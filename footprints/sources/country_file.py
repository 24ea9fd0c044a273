"""Parse a comma-separated country file (name, alpha-2 code, alpha-3 code).

The file arrives as numbered text lines. The first line is a header; blank lines
and lines without exactly three fields are skipped. Fields are split at commas
outside double quotes; a quoted field loses its quotes and a doubled quote inside
it becomes one; each field is then trimmed. Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a comma followed by an even number of double quotes up to the end of the line
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _strip(field: Column) -> Column:
    """The field without white space of any kind around it."""
    return F.regexp_replace(field, r"^\s+|\s+\z", "")


def _unquote(field: Column) -> Column:
    trimmed = _strip(field)
    quoted = trimmed.rlike(r'^"[\s\S]*"\z') & (F.length(trimmed) >= 2)
    inner = F.regexp_replace(F.substring(trimmed, 2, F.length(trimmed) - 2), '""', '"')
    return F.when(quoted, _strip(inner)).otherwise(trimmed)


@dataclass
class CountryCodes:
    """Parsed country rows plus the lines that were skipped (header included)."""

    rows: DataFrame
    skipped: DataFrame

    def skipped_count(self) -> int:
        return self.skipped.count()


def parse_country_lines(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> CountryCodes:
    """Split numbered CSV lines into ``line_no, cn, cca2, cca3`` rows."""
    # the header is the first line: a scalar subquery, evaluated once
    header_no = lines.select(F.min(line_no_col)).scalar()
    marked = lines.select(
        F.col(line_no_col).alias("line_no"),
        F.col(line_col).alias("line"),
        F.coalesce(F.col(line_no_col) == header_no, F.lit(False)).alias("is_header"),
        F.split(F.col(line_col), _SPLIT_OUTSIDE_QUOTES, -1).alias("fields"),
    )
    blank = _strip(F.regexp_replace("line", r"\s", "")) == ""
    usable = ~F.col("is_header") & ~blank & (F.size("fields") == 3)
    rows = marked.where(usable).select(
        "line_no",
        _unquote(F.col("fields")[0]).alias("cn"),
        _unquote(F.col("fields")[1]).alias("cca2"),
        _unquote(F.col("fields")[2]).alias("cca3"),
    )
    skipped = marked.where(~usable).select(
        "line_no",
        "line",
        F.when(F.col("is_header"), "header")
        .when(blank, "blank")
        .otherwise("field_count")
        .alias("reason"),
    )
    return CountryCodes(rows=rows, skipped=skipped)


def first_country_per_code(countries: DataFrame) -> DataFrame:
    """One row per alpha-2 code: the row with the smallest ``line_no`` wins."""
    best = countries.groupBy("cca2").agg(F.min(F.struct("line_no", "cca3", "cn")).alias("c"))
    return best.select("cca2", F.col("c.cca3").alias("cca3"), F.col("c.cn").alias("cn"))


__all__ = ["CountryCodes", "parse_country_lines", "first_country_per_code"]
