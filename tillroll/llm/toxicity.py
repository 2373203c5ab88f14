"""Toxicity scores by weak supervision.

Words and word beginnings that labelled toxic texts share become voters: each votes "toxic"
where it occurs. A generative label model estimates how often each voter fires on toxic and on clean texts
and how voters correlate, and gives every training text a posterior label. A linear classifier
over the voters is trained on these posteriors and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many labelled texts train the model: those with the smallest hash of doc_id.
TRAINING_TEXTS = 30_000
MOST_VOTERS = 300
# A voter must occur in so many toxic texts, and in this share of them.
LEAST_TEXTS, LEAST_SHARE = 3, 0.01
BEGINNINGS = (4, 5, 6)
REJECT_FROM = 0.7
LABEL_ACCURACY = 0.98
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> set[str]:
    """Whole words (``word$``) and word beginnings of a lower-cased text, all led by a space."""
    words = set(_WORD.findall(text))
    starts = {" " + w[:n] for n in BEGINNINGS for w in words if len(w) >= n}
    return starts | {f" {w}$" for w in words}


class Voters:
    """Find which of many terms occur in a text, in one pass over it."""

    def __init__(self, terms: list[str]):
        self.count = len(terms)
        self.automaton = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, bool]]] = {}
        for at, term in enumerate(terms):
            found.setdefault(term.strip(" $"), []).append((at, term.endswith("$")))
        for stem, uses in found.items():
            self.automaton.add_word(stem, (len(stem), uses))
        if found:
            self.automaton.make_automaton()

    def fired(self, text: str | None) -> set[int]:
        """Positions of the terms that occur in ``text``; none in a null or empty one."""
        fired: set[int] = set()
        if not text or not self.count:
            return fired
        text = text.lower()
        for end, (size, uses) in self.automaton.iter(text):
            if end >= size and text[end - size].isalpha():
                continue
            whole = end + 1 == len(text) or not text[end + 1].isalpha()
            fired.update(at for at, needs_whole in uses if whole or not needs_whole)
        return fired


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of "toxic" per text from binary votes (texts x voters).

    The ``given`` label is one more witness, right in ``LABEL_ACCURACY`` of cases.
    Expectation-maximisation estimates each voter's firing rates on
    both classes; one that does not fire abstains. Voters that correlate within the classes share their weight, so that ten
    words of one copied passage do not count as ten witnesses.
    """
    witness = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2.0 * given - 1)
    posterior = np.where(given == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic = (posterior @ votes + 0.5) / (toxic + 1)
        on_clean = ((1 - posterior) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest**2).mean(axis=0) + 1e-9)
        correlation = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        weight = 1 / np.maximum(1, np.where(correlation > 0.3, correlation, 0).sum(axis=0))
        fires = weight * np.log(on_toxic / on_clean)
        log_odds = witness + np.log(toxic / clean) + votes @ fires
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


def linear_weights(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.003) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the constant."""
    inputs = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    """Terms with their weights, and the constant term."""

    terms: list[str]
    weights: list[float]
    constant: float


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` marks (``toxic`` 0 or 1).

    Only labels given here are used, so leave out rows held back for testing. Null and other
    label values are ignored; a document labelled twice counts as toxic if any label says so.
    Without a toxic or a clean text the model has no voters and scores everything 0.5 or less.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    # The sample is bounded by TRAINING_TEXTS rows of two numbers, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic].update(terms_of((text or "").lower()))
                counts[toxic][""] += 1
        for toxic, seen in counts.items():
            yield pa.RecordBatch.from_pydict(
                {"term": list(seen), "toxic": [toxic] * len(seen), "texts": list(seen.values())},
                pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("texts", pa.int64())]),
            )

    counted = texts.mapInArrow(count, "term string, toxic int, texts long").groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("texts"))), F.lit(0)).alias("toxic"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("texts"))), F.lit(0)).alias("clean"),
    )
    least = F.greatest(F.lit(LEAST_TEXTS), F.col("all_toxic") * LEAST_SHARE)
    totals = counted.where(F.col("term") == "").select(
        F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean")
    ).first()
    if not totals or not all(totals):
        return ToxicityModel([], [], -4.0)
    ratio = F.log(
        ((F.col("toxic") + 0.5) / (totals.all_toxic + 1)) / ((F.col("clean") + 0.5) / (totals.all_clean + 1))
    )
    best = (
        counted.withColumn("all_toxic", F.lit(totals.all_toxic))
        .where((F.col("term") != "") & (F.col("toxic") >= least) & (ratio > 3))
        # Of beginnings that occur in the same texts, the shortest says it all.
        .groupBy(F.substring("term", 1, min(BEGINNINGS) + 1), "toxic", "clean")
        .agg(F.min_by("term", F.struct(F.length("term"), "term")).alias("term"))
        .orderBy((F.col("toxic") * ratio).desc(), F.length("term"), "term")
        .limit(MOST_VOTERS)
    )
    terms = [row.term for row in best.collect()]
    if not terms:
        return ToxicityModel([], [], -4.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(terms)), np.uint8)
            for at, text in enumerate(batch["text"]):
                bits[at, list(voters.fired(text.as_py()))] = 1
            packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), batch["toxic"]], ["votes", "toxic"]
            )

    # At most TRAINING_TEXTS rows of a few bytes; sorted so that sums do not depend on their order.
    rows = sorted(texts.mapInArrow(vote, "votes binary, toxic int").collect())
    packed = np.array([np.frombuffer(bytes(row.votes), np.uint8) for row in rows])
    votes = np.unpackbits(packed, axis=1)[:, : len(terms)].astype(float)
    posterior = posterior_labels(votes, np.array([row.toxic for row in rows]))
    *weights, constant = linear_weights(votes, posterior).tolist()
    return ToxicityModel(terms, weights, constant)


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add ``column``, from 0 to 1, to every row of ``docs``, from its whole text alone.

    A null or empty text has no votes and gets the score of a text without toxic terms.
    Other columns pass through unchanged.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, weights = Voters(model.terms), model.weights
        for batch in batches:
            at = batch.schema.get_field_index("text")
            odds = [
                model.constant + sum(weights[k] for k in voters.fired(text.as_py()))
                for text in batch.column(at)
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores)], [*batch.schema.names, column]
            )

    schema = docs.drop(column).select("*", F.lit(0.0).alias(column)).schema
    return docs.drop(column).mapInArrow(rate, schema)
