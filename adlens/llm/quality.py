"""Quality classifier learnt from trusted positives and unlabelled text.

A small network minimises the non-negative unbiased risk of positive-unlabelled
learning (Kiryo et al., 2017): with class prior ``pi`` and losses ``l``,

    pi * E+[l(g)] + max(0, E_unlabelled[l(-g)] - pi * E+[l(-g)])

so negative examples are never named; what the positives can't explain in the
unlabelled text acts as the negative class.  Its inputs describe how a text is
written (which kinds of characters follow each other, repetition, lengths), not
what it says, so they carry over between languages.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlens.llm.storage import hash_unit, stored

_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",;:'-", b"!?", b"|", b"\"()[]{}<>/\\=_+~`^", b"#$%&*@"]
_KIND = np.full(256, len(_KINDS), np.int64)  # the last kind: bytes of characters beyond ASCII
for _i, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _i
_N = len(_KINDS) + 1
WIDTH = _N * _N + 7


def features(text: str | None) -> np.ndarray:
    """``WIDTH`` numbers for a text; null and empty texts give zeros."""
    out = np.zeros(WIDTH, np.float32)
    if not text:
        return out
    raw = text.encode("utf-8", "surrogatepass")
    kinds = _KIND[np.frombuffer(raw, np.uint8)]
    if len(kinds) > 1:
        out[: _N * _N] = np.sqrt(np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / (len(kinds) - 1))
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    if words:
        seen = Counter(words)
        out[_N * _N :] = (
            math.log(len(words)), len(raw) / len(words) / 10, len(seen) / len(words), max(seen.values()) / len(words),
            len(seen) / math.sqrt(len(words)) / 10, len(set(lines)) / len(lines), math.log(len(words) / len(lines)),
        )
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of features."""
        a, b, c, d = self.layers
        hidden = np.maximum(((x - self.mean) / self.scale).clip(-8, 8) @ a + b, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30)))

    def score(self, text: Column) -> Column:
        """A column expression that scores whole texts."""
        model = self

        @pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            out = np.empty(len(texts))
            for start in range(0, len(texts), 1024):
                part = texts.iloc[start : start + 1024]
                out[start : start + len(part)] = model.predict(np.stack([features(t) for t in part]))
            return pd.Series(out)

        return scores(text)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60, batch: int = 1024, rate: float = 3e-3, seed: int = 0) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss by Adam."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (((x - mean) / scale).clip(-8, 8).astype(np.float32) for x in (positive, unlabelled))
    layers = [rng.normal(0, WIDTH**-0.5, (WIDTH, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order_u = rng.permutation(len(u))
        for start in range(0, len(u), batch):
            bu = u[order_u[start : start + batch]]
            bp = p[rng.integers(0, len(p), min(batch, 4 * len(p)))]
            x = np.concatenate([bp, bu])
            h = np.maximum(x @ layers[0] + layers[1], 0)
            s = 1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30)))
            n = len(bp)
            # Sigmoid loss: l(g) = 1 - s, l(-g) = s.
            negative_risk = s[n:].mean() - prior * s[:n].mean()
            slope = s * (1 - s)
            if negative_risk >= 0:
                g = np.concatenate([-2 * prior * slope[:n] / n, slope[n:] / len(bu)])
            else:  # the estimate fell below zero: undo the overfitting that caused it
                g = np.concatenate([prior * slope[:n] / n, -slope[n:] / len(bu)])
            back = np.outer(g, layers[2]) * (h > 0)
            gradients = [x.T @ back, back.sum(0), h.T @ g, g.sum()]
            step += 1
            for i, d in enumerate(gradients):
                d = d + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * d
                second[i] = 0.999 * second[i] + 0.001 * d * d
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the rows whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 40_000, max_trusted_rows: int = 40_000
) -> QualityModel:
    """Learn from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    Documents that are held out take no part.  Of the others, those labelled 1
    are the trusted positives: all of them up to ``max_trusted_rows``, and about
    that many, chosen by hash, when there are more.  The unlabelled text is a
    sample of its own, of about ``max_training_rows`` documents with or without
    a label, so few labels among many documents all count.

    The share of 1 among the labels is the class prior.  A document with several
    labels counts with the largest.  Without both kinds of label the model can't
    tell texts apart and scores each with the prior (0.5 without any label).
    """
    open_labels = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    count, prior = open_labels.agg(F.count(F.lit(1)), F.avg("quality")).first()
    prior = float(prior) if count else 0.5
    pool = documents.where(F.col("doc_id").isNotNull() & ~held_out())
    share = max_training_rows / max(pool.count(), 1)
    good = open_labels.groupBy("doc_id").agg(F.max("quality").alias("_label")).where("_label = 1").select("doc_id")
    trusted = stored(pool.select("doc_id").join(good, "doc_id", "left_semi"), "trusted-documents")
    trusted_share = max_trusted_rows / max(trusted.count(), 1)
    if trusted_share < 1:
        trusted = trusted.where(hash_unit(F.lit("trusted"), "doc_id") < trusted_share)

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes(), na_action=None)

    # The ids are at most about max_trusted_rows, so they go to the texts and not the texts to them.
    marks = F.broadcast(trusted.distinct().withColumn("_trusted", F.lit(True)))
    sample = (
        pool.select("doc_id", "text").join(marks, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("_trusted", F.lit(False)).alias("_trusted"), (hash_unit(F.lit("train"), "doc_id") < share).alias("_drawn"))
        .where("_trusted or _drawn")
        .select("doc_id", packed("text").alias("_x"), "_trusted", "_drawn")
    )
    rows = sample.toPandas().sort_values("doc_id", kind="stable")  # WIDTH numbers for each row of the two samples
    x = np.frombuffer(b"".join(rows["_x"]), np.float32).reshape(-1, WIDTH)
    positive, unlabelled = (x[rows[c].to_numpy(bool)] for c in ("_trusted", "_drawn"))
    if not len(positive) or not len(unlabelled) or not 0 < prior < 1:
        flat = math.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        zero = np.zeros((WIDTH, 1))
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), [zero, np.zeros(1), np.zeros(1), np.array(flat)])
    return fit(positive, unlabelled, prior)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) for every document."""
    return documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns as they were."""
    return documents.withColumn("_score", model.score(F.col("text"))).where(F.col("_score") >= threshold).select(*documents.columns)
