"""Find toxic passages and score documents by them.

Learning: stems (the first letters of a word, so that inflected forms count together)
get the log-odds of appearing in toxic against clean labelled documents, smoothed by a
Dirichlet prior that follows the stems' overall frequency. Scoring: a linear scan over a
text's token scores finds every maximal scoring segment, and each segment's score is
turned into the chance of seeing one as high in a clean text of that length (an
extreme-value law fitted on clean documents). A logistic curve over the evidence of all
significant segments gives the document's score.

The model is fitted on at most ``FIT_DOCS`` labelled documents and holds the stems that tell
them apart, so its size does not depend on the corpus; every text is scored whole, where it
lies.

Defined results: NULL, empty and wordless texts have no passage and get the score of a
clean text; without any toxic or any clean label every document scores 0; labels of
one document that disagree count as toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIT_DOCS = 20_000
STEM = 6
PRIOR = 500.0  # pseudo-counts that the Dirichlet prior spreads over all stems by frequency
EACH = 0.5  # and those that it gives to each stem
LEAST_Z = 4.0  # stems whose log-odds are fewer standard errors from 0 carry no score
REACH = 100  # words within which a repetition adds nothing
DRIFT = -0.05  # score of a word that carries none: passages end where toxic words do
SIGNIFICANT = 0.05  # chance in a clean text below which a passage counts
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value law of clean texts and the logistic curve."""

    scores: dict[str, float]
    scale: float = 1.0
    location: float = 0.0
    slope: float = 0.0
    offset: float = -50.0


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` in one pass (Ruzzo and Tompa).

    ``scores`` are those of successive tokens. A segment grows to the left over earlier
    ones as long as that raises its score.
    """
    # start, end, cumulative score before and after, and the last earlier segment that has less before it
    found: list[tuple[int, int, float, float, int]] = []
    total = np.concatenate(([0.0], np.cumsum(scores)))
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = i, i + 1, total[i], total[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, _, before, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, end, before, after, j))
    return [(s, e, float(a - b)) for s, e, b, a, _ in found]


def passages(text: str | None, model: ToxicityModel) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words and the segments of a text, as word positions.

    A word scores wherever it was not used in the ``REACH`` words before. So a loop of one
    phrase is no mass of evidence, while a passage counts in full when its words also
    occur far ahead of it.
    """
    words = WORD.findall((text or "").lower())
    known, used, scores = model.scores, {}, np.full(len(words), DRIFT)
    for i, word in enumerate(words):
        if (score := known.get(word[:STEM])) is not None:
            if i - used.get(word, -REACH - 1) > REACH:
                scores[i] = score
            used[word] = i
    return len(words), segments(scores)


def evidence(text: str | None, model: ToxicityModel) -> float:
    """Sum of -log(chance in a clean text) over the significant passages."""
    n, found = passages(text, model)
    total = 0.0
    for _, _, score in found:
        expected = math.exp(min(50.0, math.log(max(n, 1)) + (model.location - score) / model.scale))
        chance = -math.expm1(-expected)
        if chance < SIGNIFICANT:
            total -= math.log(max(chance, 1e-300))
    return total


def token_scores(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of stems from rows ``text, toxic``; distinct words of a document count once each."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    stems = labelled.select("toxic", F.explode(words).alias("word")).select("toxic", F.substring("word", 1, STEM).alias("stem"))
    counts = stems.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    totals = counts.agg(F.sum("bad"), F.sum("good")).head()
    bad, good = float(totals[0] or 0), float(totals[1] or 0)
    if not bad or not good:
        return {}
    prior = EACH + PRIOR * (F.col("bad") + F.col("good")) / (bad + good)
    odds = F.log((F.col("bad") + prior) / (bad + PRIOR - F.col("bad") - prior))
    odds -= F.log((F.col("good") + prior) / (good + PRIOR - F.col("good") - prior))
    error = F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    scored = counts.select("stem", odds.alias("score"), (odds / error).alias("z")).where(F.abs("z") >= LEAST_Z)
    return {row["stem"]: row["score"] for row in scored.collect()}  # some of the stems in the labelled documents


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one feature, lightly regularised."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 1e-3 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, fit_docs: int = FIT_DOCS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    ``usable`` is a condition on ``doc_id`` for the labels that may be learned from.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull()).persist()
    try:
        scores = token_scores(chosen)
        if not scores:
            return ToxicityModel({})
        first = ToxicityModel(scores)

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(n, max((s for _, _, s in found), default=0.0)) for n, found in (passages(t, first) for t in batch["text"])]
                yield pd.DataFrame(rows, columns=["words", "best"]).assign(toxic=batch["toxic"].to_numpy())

        seen = chosen.mapInPandas(measure, "words long, best double, toxic int").toPandas()
        clean = seen[(seen.toxic == 0) & (seen.words > 0) & (seen.best > 0)]
        if len(clean) > 10:
            # a clean text's best score, less log(length) * scale, follows a Gumbel law
            scale = 1.0
            for _ in range(20):
                rest = clean.best - scale * np.log(clean.words)
                scale = float(np.clip(rest.std() * math.sqrt(6) / math.pi, 0.2, 5.0))
            location = float((clean.best - scale * np.log(clean.words)).mean() - np.euler_gamma * scale)
        else:  # hardly any passage scores in all the clean texts together
            scale, location = 1.0, -math.log(max(1, seen.words[seen.toxic == 0].sum()))
        second = ToxicityModel(scores, scale, location)

        def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"x": [evidence(t, second) for t in batch["text"]], "toxic": batch["toxic"].to_numpy()})

        points = chosen.mapInPandas(weigh, "x double, toxic int").toPandas()
        slope, offset = logistic_curve(np.sqrt(points.x.to_numpy()), points.toxic.to_numpy())
        return ToxicityModel(scores, scale, location, slope, offset)
    finally:
        chosen.unpersist()


def toxicity(text: str | None, model: ToxicityModel) -> float:
    """Chance that a text is toxic."""
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, model.slope * math.sqrt(evidence(text, model)) + model.offset))))


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The toxicity (0 to 1) of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(t, shared.value) for t in texts], dtype="float64")

    return score(text)
