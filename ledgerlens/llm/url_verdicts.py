"""Allow or block web pages by their address: stated rules first, then gradient-boosted trees.

The trees learn from the addresses that a rule decides and judge all others by lexical
features.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read
from ledgerlens.llm.steps import store

#: Rules for hosts and the start of their paths.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

FEATURES = ["length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "marks", "suffix_pages", "suffix_blocked"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty without ``://`` or for null."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def rule_of(rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(fits & F.startswith("path", F.lit(slash + path)), rule).otherwise(found)
    return found


def _count(text: str, characters: str) -> Column:
    """How many of a text's characters are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Features of ``address`` (the url, never null), ``host`` and ``path``."""
    share = "(length(address) - length(replace(address, c, ''))) / length(address)"
    return pages.withColumns({
        "length": F.length("address"),
        "host_length": F.length("host"),
        "labels": F.size(F.split("host", r"\.")),
        "depth": _count("path", "/"),
        "digits": F.coalesce(F.try_divide(_count("address", string.digits), F.length("address")), F.lit(0.0)),
        "entropy": F.expr(f"aggregate(array_distinct(filter(split(address, ''), c -> c <> '')), 0D, (sum, c) -> sum - {share} * log2({share}))"),
        "parameters": _count("address", "&") + F.when(F.contains("address", F.lit("?")), 1).otherwise(0),
        "marks": _count("address", "-_%=#~"),
        "suffix": F.substring_index("host", ".", -1),
    })


def url_verdicts(
    pages: DataFrame, rules: dict[str, str] = RULES, train_rows: int = 20_000, trees: int = 10, depth: int = 4
) -> DataFrame:
    """Judge every page (``page_id``, ``url``): page_id, host, path, rule (or null) and verdict.

    The trees are trained on at most ``train_rows`` addresses that a rule decides, taken
    by the hash of page_id; the statistics of suffixes count all pages.  If the rules decide
    no page, or all in one way, the other pages get that verdict, or ``allow``.  Null and malformed
    addresses are judged by their features too.
    """
    pages = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", rule_of(rules))
    stated = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        stated = F.when(F.col("rule") == rule, verdict).otherwise(stated)
    pages = lexical_features(pages.withColumns({"stated": stated, "address": F.coalesce("url", F.lit(""))})).drop("url", "address")
    # A suffix that no rule decides counts as undecided: half blocked.
    suffixes = pages.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_pages"),
        ((F.count_if(F.col("stated") == "block") + 1) / (F.count("stated") + 2)).alias("suffix_blocked"))
    pages = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pages.join(suffixes, "suffix"))

    known = pages.where("stated IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(train_rows)
    known = store(known.select("features", F.when(F.col("stated") == "block", 1.0).otherwise(0.0).alias("label")), "known-urls")
    classes = [row["label"] for row in known.select("label").distinct().collect()]
    if len(classes) == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(known)
        pages = model.transform(pages)
    else:
        pages = pages.withColumn("prediction", F.lit(classes[0] if classes else 0.0))
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return pages.select("page_id", "host", "path", "rule", F.coalesce("stated", judged).alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, and the rule that decided it, if any."""
    return url_verdicts(read(spark, folder, "pages"))
