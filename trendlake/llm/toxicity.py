"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20


def word_features(words: set[str]) -> set[int]:
    """Hashes of lower-case words and of their first four and five letters, which stand for their stems."""
    parts = words.union([word[:4] for word in words], [word[:5] for word in words])
    # Words hold no white space, so all of them are encoded at once.
    return {crc % BUCKETS for crc in map(crc32, " ".join(parts).encode("utf-8", "replace").split())}


def text_features(text: str | None) -> set[int]:
    """The features found in a text; a null or empty text has none."""
    return word_features(set(WORD.findall((text or "").lower())))


def nonnegative_pu_fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                       steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[dict[int, float], float]:
    """Fit a logistic classifier; returns the weight of each feature and the bias.

    With class prior p, the risk of calling text clean is estimated from
    unlabelled rows minus p times that of the positives among them. When this
    difference falls below zero the model is overfitting, and the step goes the
    other way (Kiryo et al., 2017). Every feature gets a weight that positives hold
    more often than chance explains, however many there are; decay keeps the
    weights of rare ones small.
    """
    if not positive or not unlabelled or prior <= 0:
        return {}, -30.0
    flat = lambda rows: (np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]))
    (pf, pr), (uf, ur), np_, nu = flat(positive), flat(unlabelled), len(positive), len(unlabelled)
    seen, usual = np.bincount(pf, minlength=BUCKETS), np.bincount(uf, minlength=BUCKETS)
    apart = seen * np.log((seen + 0.01) / np_ / ((usual + 1) / nu))
    # Half the log-likelihood ratio. Among k features without a link to toxicity, about one at most passes log k.
    chosen = np.flatnonzero(apart > np.log(max(np.count_nonzero(seen), 2)))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(k := len(chosen))
    # Counting takes row numbers of this type; others would be converted in each step.
    pr, pf = pr[place[pf] >= 0].astype(np.intp), place[pf][place[pf] >= 0]
    ur, uf = ur[place[uf] >= 0].astype(np.intp), place[uf][place[uf] >= 0]

    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    model, mean, spread = np.zeros(k + 1), np.zeros(k + 1), np.zeros(k + 1)  # the bias comes last
    for t in range(1, steps + 1):
        zp = np.bincount(pr, model[pf], np_) + model[-1]
        zu = np.bincount(ur, model[uf], nu) + model[-1]
        as_toxic, as_clean, all_clean = -prior * sigmoid(-zp) / np_, prior * sigmoid(zp) / np_, sigmoid(zu) / nu
        if np.logaddexp(0, zu).mean() >= prior * np.logaddexp(0, zp).mean():
            gp, gu = as_toxic - as_clean, all_clean
        else:
            gp, gu = as_clean, -all_clean
        slope = np.append(np.bincount(pf, gp[pr], k) + np.bincount(uf, gu[ur], k) + decay * model[:-1], gp.sum() + gu.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        model -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.999 ** t)) + 1e-8)
    return dict(zip(chosen.tolist(), model[:-1].tolist())), float(model[-1])


def learns_from(doc_id: Column) -> Column:
    """True for four fifths of the documents, chosen by id; the others are held out for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 12000) -> tuple[dict[int, float], float]:
    """Train on documents that ``learns_from`` allows; returns the model of ``nonnegative_pu_fit``.

    Positives are documents with ``toxic`` = 1; the unlabelled text is drawn
    from all documents whatever their label. ``max_positive`` and
    ``max_unlabelled`` bound both samples, which are chosen by a hash of the id.
    The class prior is the share of toxic rows among all labels allowed. Without
    positives every text scores about zero.
    """
    known = (labels.filter(learns_from(F.col("doc_id")) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    few = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    positive = few(known.filter("toxic = 1").select("doc_id"), max_positive).withColumn("positive", F.lit(True))
    unlabelled = few(docs.select("doc_id").filter(learns_from(F.col("doc_id"))).distinct(), max_unlabelled).withColumn("positive", F.lit(False))
    # Both lists of ids are bounded, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(positive.unionByName(unlabelled)), "doc_id")

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(sorted(text_features(t)), np.int32) for t in texts], dtype=object)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        weights, bias = nonnegative_pu_fit(list(rows.features[rows.positive]), list(rows.features[~rows.positive]), prior)
        return pd.DataFrame({"feature": [-1, *weights], "weight": [bias, *weights.values()]})

    # One task gets the sample, which is bounded, and the driver gets a number for each feature with a weight.
    rows = (sample.select("doc_id", "positive", features("text").alias("features"))
            .groupBy().applyInPandas(fit, "feature int, weight double").collect())
    weights = {r.feature: r.weight for r in rows}
    return weights, weights.pop(-1, -30.0)


def toxicity_score(text: Column, model: tuple[dict[int, float], float]) -> Column:
    """The probability that a text is toxic, from 0 to 1, over the whole text; null counts as empty."""
    weights, bias = model
    weighted = frozenset(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            z = np.array([bias + sum(map(weights.__getitem__, sorted(text_features(t) & weighted))) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) to every document.

    Only text goes into a score. ``held_out`` marks ids whose labels were not
    learned from; rows without an id are never learned from and count as held out.
    """
    model = fit_toxicity(docs, labels)
    return (docs.withColumn("held_out", ~F.coalesce(learns_from(F.col("doc_id")), F.lit(False)))
            .withColumn("score", toxicity_score(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
