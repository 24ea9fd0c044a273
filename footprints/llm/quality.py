"""Judge documents by rules that are evaluated once and combined afterwards.

``rule_ledger`` measures every text and stores one bit for each rule that it fails. A
policy is a named, versioned set of rules; applying one is a bitwise test, so policies can
change without reading a text again. ``ablations`` groups the ledger by its bits (a few
hundred combinations at most, however many documents there are) and says what each rule
of a policy costs.

All measures are array and string functions inside Spark; no text leaves the JVM and
nothing is shuffled. Words are runs of characters other than ASCII white space.

Defined results: a NULL text counts as an empty one and fails ``few_words``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Name -> when a text fails, in terms of the measures. The order fixes the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 30 * n_words",
    "exclamations": "100 * n_exclamations > 50 * n_words",
}
BASE = ("few_words", "repeated_phrases")
# Versioned policies: the rules that each one enforces.
POLICIES = {
    "base-1": BASE,
    "prose-1": (*BASE, "symbols", "repeated_lines", "long_words", "exclamations"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def up(value: Column, bits: Column) -> Column:
    """``value`` without its last ``bits`` bits."""
    return F.call_function("shiftrightunsigned", value, bits)


def down(value: Column, bits: Column) -> Column:
    """``value`` followed by ``bits`` zero bits."""
    return F.call_function("shiftleft", value, bits)


def repeated_words(windows: Column, bits: Column) -> Column:
    """Words in 3-word windows that occur twice or more.

    ``windows`` is sorted; each value has a window's place in its last ``bits`` bits and
    a hash of the words above, so equal windows stand next to each other.
    """
    def same(w: Column, other: Column) -> Column:
        return F.coalesce(up(w.bitwiseXOR(other), bits) == 0, F.lit(False))

    again = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
    places = F.sort_array(F.transform(again, lambda w: w.bitwiseAND(down(F.lit(1).cast("long"), bits) - 1)))
    # a window adds the words that the one before it has not covered
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (s["words"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("words"), p.alias("last")), lambda s: s["words"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use to every row."""
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.select("*", F.explode(F.array(F.struct(
        F.array_remove(F.split(value, SPACE), "").alias("words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit("!")).cast("long").alias("n_exclamations"),
    ))).alias("_m"))
    words, bits = F.col("_m.words"), F.length(F.bin(F.size("_m.words")))
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: down(
        up(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), F.col("_bits")), F.col("_bits")) + i)
    windows = split.withColumn("_bits", bits).select("*", F.explode(F.array(F.sort_array(windows))).alias("_w"))
    return windows.select(
        *docs.columns,
        F.size("_m.words").cast("long").alias("n_words"),
        F.length(F.array_join("_m.words", "")).cast("long").alias("word_chars"),
        F.col("_m.n_symbols").alias("n_symbols"),
        (F.size("_m.lines") - F.size(F.array_distinct("_m.lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_w"), F.col("_bits")).alias("n_repeat_words"),
        F.size("_m.lines").cast("long").alias("n_lines"),
        F.col("_m.n_exclamations").alias("n_exclamations"),
    )


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the measures and ``failures``, which has one bit for each failed rule."""
    measured = measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that would be kept without it."""
    enforced = mask(POLICIES[policy])
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(enforced)).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]))
    each = combined.select("bits", "docs", F.inline(rules))
    fails, alone = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits") == F.col("bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("docs")).otherwise(0)).alias("failed"), F.sum(F.when(alone, F.col("docs")).otherwise(0)).alias("kept_without")
    )
