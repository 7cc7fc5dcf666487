"""Mixing domains to target weights when only some documents have a domain label.

A classifier trained on the labelled documents gives every document a posterior
over the domains.  Each document then gets a rate (how many times it is read in
one epoch) so that the expected tokens of every domain meet a target.

The rates are fitted by projected gradients: a step moves every document along
the slope of the squared gaps between expected and target tokens, and its rate is
the point where it stands, projected to the lower bound.  The slope needs one
distributed sum per domain.  Since only rates are projected and not the points
that they come from, all steps add up to one number per domain (its lift), and a
rate can be computed from these anywhere.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import hash_unit, stored

#: Expected tokens of a domain grow with this power of its present tokens when no targets are given.
TEMPER = 0.7
#: A domain trains the classifier with at least about so many labelled rows, or with all it has.
LEAST_ROWS = 200
#: Gradient steps that may pass without halving the squared gaps.
PATIENCE = 10


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


@dataclass
class DomainMixer:
    """A fitted mixture: turns documents into posteriors, rates and copies."""

    domains: list[str]
    model: PipelineModel | None
    text: str
    min_rate: float
    lifts: list[float] = field(default_factory=list)
    expected: dict[str, float] = field(default_factory=dict)
    targets: dict[str, float] = field(default_factory=dict)

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """The documents with ``_tokens`` and ``_p``, the posterior of every domain."""
        worded = documents.withColumn("_words", _words(self.text)).withColumn("_tokens", F.size("_words"))
        if self.model is None:  # at most one domain is known
            return worded.drop("_words").withColumn("_p", F.array(*[F.lit(1.0) for _ in self.domains]).cast("array<double>"))
        scored = self.model.transform(worded).withColumn("_p", vector_to_array("_posterior"))
        return scored.drop("_words", "_counts", "_unit", "_raw", "_posterior", "_guess")

    def rate(self, p: Column) -> Column:
        """The rate of a document with posterior ``p``; 1 before the rates are fitted."""
        moved = F.lit(1.0)
        for i, lift in enumerate(self.lifts):
            moved = moved + p[i] * F.lit(float(lift))
        return F.greatest(F.lit(float(self.min_rate)), moved) if self.lifts else moved

    def copies(self, rate: Column, key: Column) -> Column:
        """A whole number of copies whose mean is the rate; the key decides the rounding."""
        return F.floor(rate + hash_unit(F.lit("copies"), key)).cast("int")

    def apply(self, documents: DataFrame, key: str = "doc_id") -> DataFrame:
        """The mixed corpus: every document as often as its copies say, with unchanged columns.

        ``documents`` may have their posteriors already, in ``_tokens`` and ``_p``.
        """
        scored = documents if "_p" in documents.columns else self.posteriors(documents)
        columns = [c for c in documents.columns if c not in ("_p", "_tokens")]
        mixed = scored.withColumn("_copies", self.copies(self.rate(F.col("_p")), F.col(key)))
        repeated = mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        return repeated.select(*columns)


def _fit_classifier(labelled: DataFrame, text: str, domain: str, domains: list[str], features: int) -> PipelineModel | None:
    if len(domains) < 2:
        return None
    number = F.array_position(F.array(*map(F.lit, domains)), F.col(domain)) - 1
    rows = stored(
        labelled.where(F.col(domain).isin(domains)).select(_words(text).alias("_words"), number.cast("double").alias("_label"), "_weight"),
        "domain-labels",
    )
    return Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features),
        Normalizer(inputCol="_counts", outputCol="_unit"),
        LogisticRegression(
            featuresCol="_unit", labelCol="_label", weightCol="_weight", probabilityCol="_posterior", rawPredictionCol="_raw", predictionCol="_guess",
            family="multinomial", regParam=1e-4, maxIter=30,
        ),
    ]).fit(rows)


def train_domains(
    labelled: DataFrame, text: str = "text", domain: str = "domain", key: str = "doc_id", min_rate: float = 0.0, features: int = 4096,
    max_training_rows: int = 20_000,
) -> DomainMixer:
    """A mixer that knows the domains of the ``labelled`` documents; its rates are all 1 still.

    All labelled rows train the classifier, up to ``max_training_rows``.  When
    there are more, each domain gives its share of that number, chosen by hash,
    but at least about ``LEAST_ROWS`` or all it has.  Rows weigh as much as the
    labelled rows they stand for, so the domains keep their proportions.  Rows
    with a null domain don't train.
    """
    known = labelled.where(F.col(domain).isNotNull()).select(key, F.col(text), F.col(domain).cast("string").alias(domain))
    counts = known.groupBy(domain).count().collect()  # one row per domain
    domains = sorted(r[domain] for r in counts)
    drawn: Column = F.lit(1.0)
    total_rows = sum(r["count"] for r in counts)
    if total_rows > max_training_rows:
        shares = {r[domain]: min(1.0, max(max_training_rows / total_rows, LEAST_ROWS / r["count"])) for r in counts}
        drawn = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(domain))
    # The text takes part in the hash, so that rows without a key don't all share one fate.
    known = known.withColumn("_drawn", drawn).where(hash_unit(F.lit("train"), key, text) < F.col("_drawn"))
    known = known.withColumn("_weight", 1 / F.col("_drawn"))
    return DomainMixer(domains, _fit_classifier(known, text, domain, domains, features), text, min_rate)


def fit_rates(mixer: DomainMixer, scored: DataFrame, weights: Mapping[str, float] | None = None, max_steps: int = 300, tolerance: float = 1e-3) -> None:
    """Find the rates that bring the domains of ``scored`` (with ``_tokens`` and ``_p``) to their targets.

    ``weights`` gives each domain's share of the tokens; without it, shares
    follow the present tokens to the power ``TEMPER``, which lifts small domains.
    The total is the smallest at which no domain has to shrink.  A domain's part
    of a step is its gap over its present tokens.  That is the largest step that
    never overshoots, and it is as large for a rare domain as for a common one.
    Steps gather momentum, which is dropped when it leads uphill.

    Steps end when every gap is below ``tolerance`` times the domain's tokens, or
    when ``PATIENCE`` steps don't halve the squared gaps.  The latter happens when
    the lower bound holds a domain above its target: documents that are read more
    for one domain also carry tokens of others.  The nearest rates found are used,
    and a warning names the domains that miss their target by over 1 %.  Without
    tokens every rate stays 1.
    """
    k = len(mixer.domains)
    mixer.lifts = []
    if not k:
        return

    def expected_tokens(lifts: np.ndarray) -> np.ndarray:
        mixer.lifts = lifts.tolist()
        read = F.col("_tokens") * mixer.rate(F.col("_p"))
        sums = scored.select("_p", read.alias("_read")).agg(*[F.sum(F.col("_read") * F.col("_p")[i]) for i in range(k)]).first()
        return np.array([x or 0.0 for x in sums])

    sums = scored.agg(*[F.sum(F.col("_tokens") * F.col("_p")[i]) for i in range(k)]).first()
    present = np.array([x or 0.0 for x in sums])
    if present.sum() <= 0:
        return
    have = np.maximum(present, 1e-9)
    share = np.array([float(weights.get(d, 0.0)) for d in mixer.domains]) if weights is not None else have**TEMPER
    if share.min() < 0 or share.sum() <= 0:
        raise ValueError("weights must not be negative, and one known domain needs a positive weight")
    share = share / share.sum()
    target = (have[share > 0] / share[share > 0]).max() * share
    mixer.targets = dict(zip(mixer.domains, target.tolist(), strict=True))

    largest = np.maximum(target, have)
    stepped = at = np.zeros(k)
    momentum = 1.0
    losses: list[float] = []
    for step in range(max_steps + 1):
        gaps = target - expected_tokens(at)
        losses.append(float((gaps**2 / have).sum()))
        if losses[-1] == min(losses):
            nearest, left = at, gaps
        stuck = step >= PATIENCE and min(losses[-PATIENCE:]) > 0.5 * min(losses[:-PATIENCE])
        if stuck or (np.abs(gaps) <= tolerance * largest).all():
            break
        ahead = at + gaps / have
        if gaps @ (ahead - stepped) < 0:
            momentum = 1.0
        grown = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        at = ahead + (momentum - 1) / grown * (ahead - stepped)
        stepped, momentum = ahead, grown

    mixer.lifts = nearest.tolist()
    mixer.expected = dict(zip(mixer.domains, (target - left).tolist(), strict=True))
    missed = [d for d, gap, most in zip(mixer.domains, left, largest, strict=True) if abs(gap) > 0.01 * most]
    if missed:
        told = ", ".join(f"{d}: {mixer.expected[d]:.0f} instead of {mixer.targets[d]:.0f}" for d in missed)
        warnings.warn(f"expected tokens miss their targets ({told})", stacklevel=2)


def fit_mixture(
    documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float] | None = None, min_rate: float = 0.0, max_training_rows: int = 20_000
) -> DomainMixer:
    """``train_domains`` on ``labelled``, then ``fit_rates`` over all ``documents`` (``text``).

    A null or empty text has no tokens and the posterior that the classifier
    gives an empty text.  Without any labelled domain, or without documents,
    every rate is 1.
    """
    mixer = train_domains(labelled, min_rate=min_rate, max_training_rows=max_training_rows)
    fit_rates(mixer, stored(mixer.posteriors(documents.select("text")).drop("text"), "posteriors"), weights)
    return mixer


def document_rates(mixer: DomainMixer, documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, likeliest ``domain``, ``tokens``, ``rate`` and ``copies``.

    Of equally likely domains the first in sorted order counts.  ``documents``
    may have their posteriors already.
    """
    names = F.array(*map(F.lit, mixer.domains)).cast("array<string>")
    scored = documents if "_p" in documents.columns else mixer.posteriors(documents.select(key, mixer.text))
    best = F.array_position(F.col("_p"), F.array_max("_p")).cast("int")
    return scored.select(
        F.col(key).alias("doc_id"),
        F.try_element_at(names, best).alias("domain"),
        F.col("_tokens").cast("long").alias("tokens"),
        mixer.rate(F.col("_p")).alias("rate"),
    ).withColumn("copies", mixer.copies(F.col("rate"), F.col("doc_id")))
