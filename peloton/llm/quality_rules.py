"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.llm import boosted_trees
from peloton.llm.statistics import COUNTS, FEATURES, describe, labelled_sample

#: More of these never makes a text better.
ONLY_WORSE = {"symbols_per_word", "dup_line_share", "repeat_share", "bangs_per_word", "bars_per_word"}
MONOTONE = np.array([-1 if name in ONLY_WORSE else 0 for name in FEATURES])


def fit_rules(docs: DataFrame, labels: DataFrame, *, label: str = "quality",
              max_rows: int = 20_000) -> boosted_trees.Trees:
    """Trees fitted to ``max_rows`` labelled documents at most; only their statistics reach the driver."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [describe(t)[1] for t in batch["text"]], "y": batch["label"]})

    sample = labelled_sample(docs, labels, label, max_rows, [F.coalesce("text", F.lit("")).alias("text")])
    rows = sample.mapInPandas(measure, "x array<double>, y double").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, rows["y"]])  # the fit doesn't depend on the order in which rows arrive
    return boosted_trees.fit(x[order], rows["y"].to_numpy(float)[order], MONOTONE)


def apply_rules(docs: DataFrame, trees: boosted_trees.Trees, *, min_words: int = 50, max_repeat: float = 0.5,
                threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, the statistics, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``max_repeat`` of them in repeated passages.  The others are kept if the
    trees give them ``threshold`` or more.  A null text has no words and fails.
    Null ids and repeated rows are kept as rows; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [describe(t) for t in batch["text"]]
            out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.assign(score=trees.score(np.array([x for _, x in found], float).reshape(-1, len(FEATURES))))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = ", ".join(f"{name} long" for name in COUNTS)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    return (rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, score double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= threshold)))
