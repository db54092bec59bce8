"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

The score of a text with features ``x`` is the logistic function of

    b + sum(w_i x_i) + sum over pairs i < j of (v_i . v_j) x_i x_j

where each ``v_i`` is a short vector.  The sum over pairs equals half of
``|sum(v_i x_i)|^2 - sum(|v_i|^2 x_i^2)``, which takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peloton.llm.statistics import FEATURES, describe, labelled_sample

WORD_SLOTS = 1 << 16
META_SLOTS = 1 << 8
BINS = 16


def word_features(text: str) -> np.ndarray:
    """Slots of the distinct words of a text, in lower case."""
    slots = {crc32(word) for word in text.lower().encode().split()}
    return np.unique(np.fromiter(slots, np.int64, len(slots)) % WORD_SLOTS)


@dataclass
class Machine:
    """``edges`` bins the structure statistics; ``weights`` holds ``w`` and ``v`` of each slot."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray

    def features(self, words: np.ndarray, structure: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots and values.  Words share a weight of 1; each statistic and metadata value has 1."""
        return _features(self.edges, words, structure, metadata)

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not rows:
            return np.zeros(0)
        slots, values, starts = _flat(rows)
        return _logistic(_forward(self.bias, self.weights, slots, values, starts)[0])


def _features(edges, words, structure, metadata):
    bins = [np.searchsorted(edges[:, j], value) for j, value in enumerate(structure)]
    own = WORD_SLOTS + META_SLOTS + np.arange(len(bins)) * BINS + bins
    slots = np.concatenate([np.asarray(words, np.int64), WORD_SLOTS + np.asarray(metadata, np.int64), own])
    values = np.ones(len(slots))
    values[:len(words)] = 1 / np.sqrt(max(len(words), 1))
    return slots, values


def _flat(rows):
    sizes = [len(slots) for slots, _ in rows]
    return np.concatenate([s for s, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum([0, *sizes[:-1]])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _forward(bias, weights, slots, values, starts):
    terms = weights[slots] * values[:, None]
    sums = np.add.reduceat(terms, starts)
    squares = np.add.reduceat(terms[:, 1:] ** 2, starts)
    return bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares.sum(axis=1)) / 2, terms, sums


def train(rows: list[tuple], labels: np.ndarray, *, factors: int = 8, epochs: int = 6, batch: int = 128,
          rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> Machine:
    """Fit to ``(words, structure, metadata)`` rows with 0/1 labels by Adam on small batches.

    Without rows, every text scores one half.
    """
    rng = np.random.default_rng(seed)
    structure = np.array([s for _, s, _ in rows]).reshape(-1, len(FEATURES))
    edges = (np.quantile(structure, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if len(rows)
             else np.zeros((BINS - 1, len(FEATURES))))
    n_slots = WORD_SLOTS + META_SLOTS + BINS * len(FEATURES)
    weights = np.concatenate([np.zeros((n_slots, 1)), rng.normal(0, 0.02, (n_slots, factors))], axis=1)
    data = [_features(edges, *row) for row in rows]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    bias = 0.0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(data), batch):
            picked = order[at:at + batch]
            slots, values, starts = _flat([data[i] for i in picked])
            z, terms, sums = _forward(bias, weights, slots, values, starts)
            error = (_logistic(z) - labels[picked]) / len(picked)
            of = np.repeat(np.arange(len(picked)), np.diff([*starts, len(slots)]))
            slope = np.concatenate([np.ones((len(slots), 1)), sums[of, 1:] - terms[:, 1:]], axis=1)
            slope *= (values * error[of])[:, None]
            used, where = np.unique(slots, return_inverse=True)
            gradient = np.stack([np.bincount(where, slope[:, k], len(used)) for k in range(factors + 1)], axis=1)
            gradient += decay * weights[used]
            first[used] = 0.9 * first[used] + 0.1 * gradient
            second[used] = 0.99 * second[used] + 0.01 * gradient ** 2
            weights[used] -= rate * first[used] / (np.sqrt(second[used]) + 1e-8)
            bias -= rate * error.sum() * 10
    return Machine(edges, bias, weights)


def _input_columns(metadata: dict[str, Column], text: str) -> list[Column]:
    """The text, and the slots of the metadata values; null values have a slot of their own."""
    slots = [F.crc32(F.concat_ws("=", F.lit(name), value.cast("string")).cast("binary")) % META_SLOTS
             for name, value in metadata.items()]
    return [F.coalesce(F.col(text), F.lit("")).alias("text"), F.array(*slots).cast("array<long>").alias("metadata")]


def fit_classifier(docs: DataFrame, labels: DataFrame, *, metadata: dict[str, Column] | None = None,
                   label: str = "quality", max_rows: int = 12_000, text: str = "text") -> Machine:
    """A machine fitted to ``max_rows`` labelled documents at most.

    Tasks turn their texts into slots and statistics; only those reach the driver.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [word_features(t).astype(np.int32) for t in batch["text"]],
                                "structure": [describe(t)[1] for t in batch["text"]],
                                "metadata": batch["metadata"], "label": batch["label"]})

    sample = labelled_sample(docs, labels, label, max_rows, _input_columns(metadata or {}, text))
    rows = sample.mapInPandas(
        run, "words array<int>, structure array<double>, metadata array<long>, label double").toPandas()
    rows = rows.assign(key=[(len(w), *s) for w, s in zip(rows["words"], rows["structure"])]).sort_values("key")
    return train(list(zip(rows["words"], rows["structure"], rows["metadata"])), rows["label"].to_numpy(float))


def _scorer(docs: DataFrame, machine: Machine):
    """A function that scores a batch with columns ``text`` and ``metadata``."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # about 5 MB whatever the data

    def run(batch: pd.DataFrame) -> np.ndarray:
        scores = []
        for at in range(0, len(batch), 64):
            part = batch.iloc[at:at + 64]
            scores.append(shared.value.score([shared.value.features(word_features(t), describe(t)[1], m)
                                              for t, m in zip(part["text"], part["metadata"])]))
        return np.concatenate([*scores, np.zeros(0)])

    return run


def score(docs: DataFrame, machine: Machine, *, metadata: dict[str, Column] | None = None, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, score``, the probability that a text is good.

    A null text scores as an empty one.  Null ids and repeated rows are kept;
    columns other than those named are ignored.
    """
    scores = _scorer(docs, machine)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(score=scores(batch))

    rows = docs.select(F.col(doc_id).alias("doc_id"), *_input_columns(metadata or {}, text))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def select_good(docs: DataFrame, machine: Machine, threshold: float, *, metadata: dict[str, Column] | None = None,
                text: str = "text") -> DataFrame:
    """The rows whose text scores ``threshold`` or more, as they are and with all columns.

    A null text scores as an empty one; rows that repeat all stay or all go.
    """
    scores = _scorer(docs, machine)

    @F.pandas_udf("double")
    def score_of(texts: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series(scores(pd.DataFrame({"text": texts, "metadata": slots})))

    return docs.where(score_of(*_input_columns(metadata or {}, text)) >= threshold)
