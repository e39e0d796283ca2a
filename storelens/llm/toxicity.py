"""A toxicity score for every document, learned by weak supervision.

Many weak voters look at a text: word beginnings that toxic documents share
(a lexicon drawn from labelled rows) and surface patterns such as shouting. A
generative label model estimates how often each voter fires on toxic and on
clean texts and how the voters go together, without looking at labels again,
and gives each sampled text a probability of being toxic. A linear classifier
over word beginnings is trained on those probabilities and scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import saved

WORD = re.compile(r"[^\W\d_]+")
#: Least share of toxic texts among all that have a voter's term. The label model weighs what is less than sure.
LIKELY = 0.9
#: How often terms are chosen that together cover the toxic texts: the first set votes, all are features of the classifier.
COVERS = 4
CLEAR_CORRELATION = 0.5
PATTERNS = {
    "exclamations": re.compile(r"!{2,}"),
    "symbols": re.compile(r"[#$%&*@]{3,}"),
    "shouting": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){4,}"),
    "second person": re.compile(r"\b(?:you are|you're|your)\b", re.IGNORECASE),
}


def word_starts(text: str | None) -> set[str]:
    """The first four and the first five letters of each word, lower-cased; shorter words are whole."""
    words = WORD.findall(" ".join(set((text or "").lower().split())))
    return {w[:5] for w in words} | {w[:4] for w in words}


def _patterns(text: str | None) -> list[str]:
    return [name for name, pattern in PATTERNS.items() if pattern.search(text or "")]


@dataclass
class LabelModel:
    """A two-class model of votes: how often each voter fires in either class.

    ``fires`` has a row per voter (clean, toxic). A voter that doesn't fire
    abstains. Voters that fire together within a class tell less than
    independent ones: ``overlap`` is one plus the sum of a voter's clear
    correlations with the others, and its evidence is divided by it.
    """

    prior: float
    fires: np.ndarray = field(default_factory=lambda: np.empty((0, 2)))
    overlap: np.ndarray = field(default_factory=lambda: np.empty(0))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        clean, toxic = self.fires.T
        return np.log(self.prior / (1 - self.prior)) + votes @ (np.log(toxic / clean) / self.overlap)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(votes), -30, 30)))

    @classmethod
    def fitted(cls, votes: np.ndarray, guess: np.ndarray, rounds: int = 25) -> LabelModel:
        """Expectation maximisation from ``guess``, the first probability of each row."""
        p, model = guess, cls(0.1)
        for _ in range(rounds):
            weight = np.stack([1 - p, p])
            total = weight.sum(1)
            fires = ((weight @ votes + 0.1) / (total[:, None] + 1.0)).T
            centred = votes - np.outer(1 - p, fires[:, 0]) - np.outer(p, fires[:, 1])
            covariance = centred.T @ centred / len(votes)
            scale = np.sqrt(np.diag(covariance)) + 1e-9
            correlation = np.clip(covariance / np.outer(scale, scale), 0, 1)
            correlation[correlation < CLEAR_CORRELATION] = 0
            np.fill_diagonal(correlation, 0)
            model = cls(float(np.clip(total[1] / len(votes), 1e-3, 0.5)), fires, 1 + correlation.sum(1))
            after = model.posterior(votes)
            if np.abs(after - p).max() < 1e-4:
                break
            p = after
        return model


@dataclass(frozen=True)
class LinearModel:
    """Weights of word beginnings and a bias; scores are logistic."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        hits = self.weights.keys() & word_starts(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(hits)), -30, 30))))

    @classmethod
    def trained(cls, terms: list[str], present: np.ndarray, p: np.ndarray, rounds: int = 30) -> LinearModel:
        """Logistic regression of probabilities ``p`` on the terms ``present`` in each text.

        Newton's method with a ridge, so that terms which always go together
        share their weight.
        """
        x = np.hstack([present, np.ones((len(present), 1))])
        start = np.append(np.zeros(len(terms)), NOTHING_KNOWN.bias)
        ridge = np.append(np.full(len(terms), 0.1), 0.001)

        def loss(w: np.ndarray) -> float:
            z = x @ w
            return float((np.logaddexp(0, z) - p * z).sum() + (ridge * (w - start) ** 2).sum() / 2)

        w, held = start, loss(start)
        for _ in range(rounds):
            q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (q - p) + ridge * (w - start)
            curve = (x * (q * (1 - q))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            # A full step can leap over the best weights and back; halved steps can't.
            while np.abs(step).max() > 1e-6 and loss(w - step) > held - 1e-4 * slope @ step:
                step = step / 2
            w = w - step
            held = loss(w)
            if np.abs(step).max() <= 1e-6:
                break
        return cls({t: float(v) for t, v in zip(terms, w[:-1], strict=True)}, float(w[-1]))


#: Without labels to learn from, no text counts as toxic.
NOTHING_KNOWN = LinearModel({}, -3.0)


def _covering(toxic: np.ndarray, least: int) -> list[int]:
    """Terms (columns) chosen one by one, each for the most toxic texts that no earlier one is in.

    Copies of one toxic text share all their words; this way they add only
    the words that other toxic texts have too.
    """
    chosen, left = [], toxic
    while left.size and (counts := left.sum(axis=0, dtype=np.int64)).max() >= least:
        chosen.append(int(counts.argmax()))
        left = left[left[:, chosen[-1]] == 0]
    return chosen


def fit(
    docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "toxic", sample_rows: int = 12_000
) -> LinearModel:
    """A toxicity classifier for texts like those of ``docs``.

    ``labels`` (id and a 0/1 label) marks some documents. At most
    ``sample_rows`` labelled documents, chosen by the hash of their
    identifier, are used. Rows without label or text don't count. Without any
    toxic or any clean labelled document no text counts as toxic.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("__id"), F.col(label).cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
    chosen = docs.sparkSession.createDataFrame(chosen.toPandas(), chosen.schema)
    joined = docs.select(F.col(id).alias("__id"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "__id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "toxic": batch["toxic"],
                "terms": [sorted(word_starts(t)) for t in batch["text"]],
                "patterns": [_patterns(t) for t in batch["text"]],
            })

    sample = saved(joined.select("toxic", "text").mapInPandas(features, "toxic int, terms array<string>, patterns array<string>"), "sample")
    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return NOTHING_KNOWN
    least = max(2, round(0.002 * n_toxic))
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic"))
    marking = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= LIKELY * F.col("texts")))
    # No more than the sample's toxic texts have words. Surer terms come first, and so win ties.
    ordered = marking.orderBy(F.desc(F.col("toxic") / F.col("texts")), F.desc("toxic"), "term")
    terms = ordered.toPandas()["term"].tolist()
    numbers = {t: i for i, t in enumerate(terms)}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[numbers[t] for t in row if t in numbers] for row in batch["terms"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": found, "patterns": batch["patterns"]})

    rows = sample.mapInPandas(numbered, "toxic int, terms array<int>, patterns array<string>").toPandas()
    rows = sorted(zip(rows["toxic"], map(sorted, rows["terms"]), map(sorted, rows["patterns"]), strict=True))  # sums agree in every run
    present = np.zeros((len(rows), len(terms)), np.uint8)
    for i, (_, found, _) in enumerate(rows):
        present[i, found] = 1
    marked_toxic = np.array([toxic == 1 for toxic, _, _ in rows])
    covers, left = [], present[marked_toxic]
    for _ in range(COVERS):
        covers.append(_covering(left, least))
        left = left.copy()
        left[:, covers[-1]] = 0
    voters, features = covers[0], [t for cover in covers for t in cover]
    if not voters:
        return NOTHING_KNOWN
    lexicon = present[:, voters]
    insulting = lexicon.any(axis=1)
    surface = np.array([[name in found for name in PATTERNS] for _, _, found in rows])
    votes = np.hstack([lexicon, ~insulting[:, None], surface]).astype(np.float64)  # the middle one votes for clean texts
    model = LabelModel.fitted(votes, np.where(insulting, 0.9, 0.02))
    return LinearModel.trained([terms[t] for t in features], present[:, features], model.posterior(votes))


def toxicity(text: Column, model: LinearModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL and empty texts get the score of no words."""

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    scores.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(scores, "double")(text)


def drop_toxic(docs: DataFrame, model: LinearModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns unchanged."""
    return docs.where(toxicity(F.col(text), model) < threshold)
