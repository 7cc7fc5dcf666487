"""URL filter: explicit rules first, gradient-boosted trees for the rest.

The trees see only the URL's spelling: its length, depth, digits, character
entropy and parameters, and how often labelled URLs below the same host suffix
are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import hash_unit, stored

FEATURES = [
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens",
    "entropy", "parameters", "suffix_rate", "suffix_seen", "domain_rate", "domain_seen",
]
#: A suffix's rate counts as if so many URLs at the overall rate had been seen below it.
PRIOR_URLS = 5.0


@dataclass(frozen=True)
class UrlRule:
    """``host`` covers its subdomains; ``path`` is a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``verdict``), or null."""
    found: Column | None = None
    for r in sorted(rules, key=lambda r: -len(r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        held = F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, held) if found is None else found.when(fits, held)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    length = F.char_length(url)
    characters = F.array_distinct(F.split(url, ""))

    def share(c: Column) -> Column:
        return (length - F.char_length(F.replace(url, c, F.lit("")))) / length

    entropy = F.aggregate(
        F.filter(characters, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c))
    )
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": length,
        "host_length": F.char_length(host),
        "host_labels": F.size(F.split(host, r"\.")),
        "depth": F.regexp_count(path, F.lit("/+[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": entropy,
        "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1),
    }


def _prepared(urls: DataFrame, url: str) -> DataFrame:
    host, path = host_and_path(F.col(url))
    parts = urls.withColumns({"_host": host, "_path": path})
    lexical = _lexical(F.col(url), F.col("_host"), F.col("_path"))
    return parts.withColumns(
        {f"_{n}": c.cast("double") for n, c in lexical.items()}
        | {"_suffix": F.substring_index("_host", ".", -1), "_domain": F.substring_index("_host", ".", -2)}
    )


@dataclass
class UrlFilter:
    """A trained filter; ``score`` adds ``probability`` of a block to URLs."""

    model: GBTClassificationModel | None
    rate: float
    suffixes: DataFrame | None
    domains: DataFrame | None

    def _with_rates(self, rows: DataFrame) -> DataFrame:
        for kind, stats in (("suffix", self.suffixes), ("domain", self.domains)):
            renamed = stats.select(F.col("key").alias(f"_{kind}_key"), F.col("seen").alias("_s"), F.col("blocked").alias("_b"))
            seen, blocked = F.coalesce("_s", F.lit(0)), F.coalesce("_b", F.lit(0.0))
            rows = (
                rows.join(renamed, on=F.col(f"_{kind}") == F.col(f"_{kind}_key"), how="left")
                .withColumns({
                    f"_{kind}_rate": (blocked + PRIOR_URLS * self.rate) / (seen + PRIOR_URLS),
                    f"_{kind}_seen": F.log1p(seen.cast("double")),
                })
                .drop(f"_{kind}_key", "_s", "_b")
            )
        return rows

    def score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        if self.model is None:
            return urls.withColumn("probability", F.lit(self.rate))
        from pyspark.ml.functions import vector_to_array

        rows = self._with_rates(_prepared(urls, url))
        vectors = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features").transform(rows)
        scored = self.model.transform(vectors).withColumn("_score", vector_to_array("_probability")[1])
        return scored.select(*[c for c in urls.columns if c != "probability"], F.col("_score").alias("probability"))


def train_url_filter(
    labelled: DataFrame,
    url: str = "url",
    label: str = "blocked",
    max_training_rows: int = 20_000,
    trees: int = 20,
    depth: int = 4,
) -> UrlFilter:
    """Train on URLs with a 0/1 ``label``.

    Half of them, but at most about ``max_training_rows``, chosen by hash, train
    the trees.  All others give the suffix and domain statistics, so that no URL
    sees its own label in a statistic.  Rows without a label are ignored.  If the labels hold fewer than
    two classes, the filter gives every URL the labels' mean (0 without any).
    A null URL scores like an empty one.
    """
    known = labelled.where(F.col(label).isNotNull()).select(F.col(url), F.col(label).cast("double").alias("_label"))
    total, mean = known.agg(F.count(F.lit(1)), F.avg("_label")).first()
    if not total or mean in (0.0, 1.0):
        return UrlFilter(None, float(mean or 0.0), None, None)
    drawn = hash_unit(F.lit("train"), F.coalesce(F.col(url), F.lit(""))) < min(0.5, max_training_rows / total)
    rows = stored(_prepared(known.where(drawn), url), "labelled-urls")
    counts = [F.count(F.lit(1)).alias("seen"), F.sum("_label").alias("blocked")]
    domains = stored(_prepared(known.where(~drawn), url).groupBy(F.col("_domain").alias("key")).agg(*counts), "domain-statistics")
    suffixes = domains.groupBy(F.substring_index("key", ".", -1).alias("key")).agg(F.sum("seen").alias("seen"), F.sum("blocked").alias("blocked"))
    made = UrlFilter(None, float(mean), stored(suffixes, "suffix-statistics"), domains)
    vectors = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features")
    training = vectors.transform(made._with_rates(rows)).select("_features", "_label")
    if training.select("_label").distinct().count() < 2:
        return UrlFilter(None, float(mean), None, None)
    made.model = GBTClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_guess",
        maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, maxBins=32,
    ).setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(training.coalesce(4))
    return made


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    key: str = "page_id",
    url: str = "url",
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """A verdict for every page's URL.

    The longest fitting rule decides.  For URLs without a rule, trees are
    trained on all URLs as the rules label them, with ``allow`` where no rule
    fits: what looks like the blocked URLs is blocked too, from a probability
    of ``threshold`` up.  Returns the key, ``host``, ``path``, ``rule`` (or null), ``verdict``
    and ``probability``, one row per input row.
    """
    host, path = host_and_path(F.col(url))
    judged = (
        pages.select(F.col(key), F.col(url).alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    labelled = judged.select("url", F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)).cast("int").alias("blocked"))
    trained = train_url_filter(labelled, max_training_rows=max_training_rows)
    decided = F.when(F.col("probability") >= threshold, "block").otherwise("allow")
    return trained.score(judged).select(
        key, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", decided).alias("verdict"), "probability"
    )
