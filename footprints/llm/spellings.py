"""Group words that differ by one letter under their most frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one into the
other. They are found by asymmetric chunks: the shorter word gives two disjoint chunks,
the other one its grams of that length. One edit spares a chunk, which then lies in the
other word where it was or one place on; grams at other places cannot meet a chunk and are
not sent. A common chunk alone would bring too many words together, so what is left of both
words, which holds the edit, is cut into chunks in the same way, and both levels must agree.
Pairs that meet are verified by their edit distance.

Everything is a DataFrame plan: words are counted before the first shuffle, and only the
distinct frequent ones are joined.

Defined results: a NULL text has no words; repeated rows count again; a NULL id is written
as an empty string in the hash that picks misspelled words; an empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.session import store_table

RUNS = r"([A-Za-zÀ-ÿ]+)"
TYPO_EVERY = 97


def words_with_typos(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", every: int = TYPO_EVERY) -> DataFrame:
    """``word`` for every run of letters, A-Z in lower case, one of ``every`` without one of its letters.

    The runs that lose a letter, and the letter, are picked by a hash of id and run, so
    that they are the same in every run of the job.
    """
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("doc"), F.explode(F.regexp_extract_all(lower, F.lit(RUNS), F.lit(1))).alias("run"))
    hashed = runs.withColumn("h", F.crc32(F.concat_ws(":", "doc", "run")))
    at = F.pmod("h", F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    return hashed.select(F.when(F.col("h") % every == 0, cut).otherwise(F.col("run")).alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: distinct words of at least ``min_length`` characters found ``min_count`` times."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def chunks(word: Column, length: Column, shift: int) -> list[tuple[Column, Column]]:
    """The two chunks of a word of ``length`` characters, each with the rest of the word.

    With a ``shift`` the word is one character longer than ``length``, and the grams are
    returned that equal the chunks of a near word: the first in place, the second one on.
    """
    half, size = F.floor(length / 2).cast("int"), F.char_length(word)
    second = half + 1 + shift
    return [
        (F.substring(word, F.lit(1), half), F.substring(word, half + 1, size)),
        (F.substring(word, second, half), F.concat(F.substring(word, F.lit(1), second - 1), F.substring(word, second + half, size))),
    ]


def chunk_keys(word: Column, length: Column, shift: int = 0) -> Column:
    """Hashes of the pairs of chunks, one of the word and one of its rest, that an edit may spare."""
    keys = []
    for i, (kept, rest) in enumerate(chunks(word, length, shift)):
        for j, (also_kept, _) in enumerate(chunks(rest, length - F.floor(length / 2), shift)):
            keys.append(F.xxhash64(length, F.lit(2 * i + j), kept, also_kept))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words (``word, n``) that differ by exactly one edit, both ways."""
    size = F.char_length("word")
    own = words.select("word", "n", F.explode(chunk_keys(F.col("word"), size)).alias("key"))
    longer = words.select("word", "n", F.explode(chunk_keys(F.col("word"), size - 1, shift=1)).alias("key"), F.lit(True).alias("longer"))
    others = own.withColumn("longer", F.lit(False)).union(longer).toDF("near", "near_n", "key", "longer")
    met = own.join(others, "key").where((F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for frequent words (``word, n``).

    A word's form is its most frequent near word (of equal ones the first in code-point
    order) if that is at least ``ratio`` times as frequent as the word itself. ``root`` is
    where the forms lead to. Roots are found by doubling steps, stored one by one, as
    frequencies grow with every form.
    """
    words = store_table(words, "spelling-words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("form", F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.near")))
    forms = found.select("word", "form", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("form").isNotNull(), -F.col("best.rank")).alias("form_n"))
    forms = store_table(forms, "spelling-forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "next")
        moved = store_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    named = forms.join(roots, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
