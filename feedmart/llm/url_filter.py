"""URL filtering: explicit rules first, boosted trees on the URL's spelling for the rest.

A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts with the
rule's path; of several that fit, the longest decides.  URLs that a rule decides are the labelled
examples from which gradient-boosted trees learn to judge all others, by length, depth, digits,
entropy, parameters and the share of blocked URLs with the same host ending.

A URL that is NULL or has no ``://`` has an empty host and path, and the trees judge it like any
other.  While the labelled URLs hold one verdict only, that verdict goes for all; without any, all
are allowed.  Everything runs inside Spark's JVM.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm import samples

ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters", "parameter_length",
    "suffix_blocked",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL, both empty if it has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules that fit, NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    characters = F.array_distinct(F.split(text, ""))
    bits = F.aggregate(
        characters,
        F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            (size - F.length(F.replace(text, c))) * F.log2((size - F.length(F.replace(text, c))).cast("double"))
        ),
    )
    return F.when(size > 0, F.log2(size.cast("double")) - bits / size).otherwise(0.0)


def _with_features(urls: DataFrame, suffixes: DataFrame, into: str) -> DataFrame:
    """Add the vector of lexical features; needs columns ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    count = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark)))
    values = {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_depth": count(F.col("host"), "."),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count(query, "="),
        "parameter_length": F.length(query),
        "suffix_blocked": F.coalesce("blocked", F.lit(0.5)),
    }
    # A labelled host ends as the host of its rule does, so there are no more rows than rules.
    joined = urls.withColumn("suffix", _suffix(F.col("host"))).join(F.broadcast(suffixes), "suffix", "left")
    named = joined.select(*urls.columns, F.struct(*(v.cast("double").alias(k) for k, v in values.items())).alias("features"))
    flat = named.select(*urls.columns, "features.*")
    return VectorAssembler(inputCols=FEATURES, outputCol=into).transform(flat).drop(*FEATURES)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _blocked_by_suffix(labelled: DataFrame, rows: dict[int, int]) -> DataFrame:
    """Share of blocked URLs by host ending over all labelled rows, both verdicts weighing the same."""
    ending = _suffix(host_and_path(F.col("text"))[0])
    counted = labelled.where("blocked is not null").groupBy(ending.alias("suffix")).agg(F.sum("blocked").alias("n"), F.count("*").alias("all"))
    blocked, allowed = F.col("n") / rows[1], (F.col("all") - F.col("n")) / rows[0]
    return counted.select("suffix", (blocked / (blocked + allowed)).alias("blocked"))


def judge(urls: DataFrame, allowed: list[str], blocked: list[str], urls_per_verdict: int = 10_000) -> DataFrame:
    """Judge a table with columns ``id`` and ``url``.

    Returns ``id``, ``url``, ``host``, ``path``, the deciding ``rule`` (NULL if none fits) and the
    ``verdict``.  The trees are fitted on about ``urls_per_verdict`` distinct URLs of each verdict.
    """
    host, path = host_and_path(F.col("url"))
    judged = urls.select("id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allowed, *blocked]))
    by_rule = F.when(F.col("rule").isin(blocked), BLOCK).when(F.col("rule").isNotNull(), ALLOW)

    labelled = judged.select(F.col("url").alias("text"), (by_rule == BLOCK).cast("int").alias("blocked"))
    sample, rows = samples.per_label(labelled, "blocked", urls_per_verdict)
    sample = sample.persist()
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        other = BLOCK if 1 in sizes else ALLOW
        return judged.withColumn("verdict", F.coalesce(by_rule, F.lit(other)))

    # Both verdicts weigh the same, so that the commoner one is not the answer to every doubt.
    weight = F.when(F.col("label") == 1, 1 / sizes[1]).otherwise(1 / sizes[0]) * min(sizes.values())
    host, path = host_and_path(F.col("url"))
    examples = sample.withColumnRenamed("text", "url").withColumns({"host": host, "path": path, "weight": weight})
    suffixes = _blocked_by_suffix(labelled, rows).persist()  # for fitting and judging
    trees = GBTClassifier(featuresCol="spelling", labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=11)
    model = trees.fit(_with_features(examples, suffixes, "spelling").select("spelling", "label", "weight").coalesce(4))
    scored = model.transform(_with_features(judged, suffixes, "spelling"))
    by_trees = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("id", "url", "host", "path", "rule", F.coalesce(by_rule, by_trees).alias("verdict"))
