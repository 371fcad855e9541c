"""URL filtering by rules, and by boosted trees where no rule fits.

A rule allows or blocks a host with all its subdomains below a path. URLs that
a rule decides are also labelled examples: gradient-boosted trees learn from
them what allowed and blocked URLs look like, from lexical features alone, and
judge the URLs that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TRAINING_ROWS = 20_000
TREES = 10
DEPTH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens", "entropy",
            "parameters", "fragment", "suffix_blocked"]


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(text, _PARTS, 2)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, or null."""
    fits = []
    for rule in rules:
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits.append((rule, on_host & F.startswith(F.col("path"), F.lit(slash + path))))
    fits.sort(key=lambda x: (-len(x[0]), x[0]))
    return F.coalesce(*[F.when(fit, F.lit(rule)) for rule, fit in fits], F.lit(None).cast("string"))


def _lexical(url: Column) -> dict[str, Column]:
    """Lexical features of a URL with its ``host`` and ``path``."""
    length = F.greatest(F.length(url), F.lit(1))
    counts = [F.length(url) - F.length(F.translate(url, c, "")) for c in f"{_LOWER}0123456789-./_=&?:%"]
    entropy = -sum(((n / length) * F.log2(F.greatest(n, F.lit(1)) / length) for n in counts), F.lit(0.0))
    return {
        "length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.length("path") - F.length(F.translate("path", "/", "")),
        "labels": F.length("host") - F.length(F.translate("host", ".", "")),
        "digit_share": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / length,
        "hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
        "entropy": entropy,
        "parameters": F.when(F.contains(url, F.lit("?")),
                             1 + F.length(url) - F.length(F.translate(url, "&", ""))).otherwise(0),
        "fragment": F.contains(url, F.lit("#")).cast("int"),
    }


def _with_features(pages: DataFrame) -> DataFrame:
    url = F.translate(F.coalesce(F.col("url"), F.lit("")), _UPPER, _LOWER)
    return pages.withColumns({k: v.cast("double") for k, v in _lexical(url).items()}) \
        .withColumn("suffix", F.element_at(F.split("host", r"\."), -1))


def _suffix_shares(labelled: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """For each last label of a host, the share of blocked URLs, drawn towards one half where few are known."""
    return labelled.groupBy("suffix").agg(
        ((F.sum("blocked") + smoothing / 2) / (F.count(F.lit(1)) + smoothing)).alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Allow or block each URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``page_id`` and ``url``. The longest fitting rule decides.
    Other URLs are judged by trees fitted to about ``training_rows`` of the
    URLs that rules decide; if those are all allowed or all blocked, the others
    are judged like them, and without any they are allowed. A null URL has an
    empty host and path and is judged like any other.
    """
    host, path = url_parts()
    parsed = pages.select("page_id", F.col("url").cast("string").alias("url")) \
        .withColumns({"host": host, "path": path})
    ruled = _with_features(parsed.withColumn("rule", matching_rule(rules)))
    ruled = ruled.withColumn("ruling", F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                                                  F.lit(None).cast("string")))
    labelled = ruled.where("ruling IS NOT NULL").withColumn("blocked", (F.col("ruling") == "block").cast("double"))
    known = {r["blocked"]: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    result = ["page_id", "host", "path", "rule"]
    if len(known) < 2:
        return ruled.select(*result, F.coalesce("ruling", F.lit("block" if 1.0 in known else "allow")).alias("verdict"))

    shares = _suffix_shares(labelled)
    place = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < min(1.0, training_rows / sum(known.values()))).join(shares, "suffix")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=5)
    model = trees.fit(vector.transform(sample).select("features", "blocked"))
    judged = model.transform(vector.transform(
        ruled.join(shares, "suffix", "left").fillna({"suffix_blocked": 0.5})))
    judgement = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("ruling", judgement).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
