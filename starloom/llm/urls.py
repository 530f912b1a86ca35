"""URL filtering: explicit rules first, then gradient-boosted trees on URL features.

All scoring logic, including the trees, uses column expressions, so it runs in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    split,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.tasks import stored
from starloom.session import new_scratch_path

ALLOW, BLOCK = "allow", "block"

# DNS limits a label to 63 characters. A longer suffix is treated as missing.
_SUFFIX = r"\.([a-z][a-z0-9-]{0,62})(?::\d*)?$"
# Pseudo-count that smooths each suffix's block rate toward the global block rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class Rule:
    """Applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.name), len(self.host), self.verdict == BLOCK

    def fits(self) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{self.host}")
        return in_domain & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Per-`suffix` statistics, and trees as SQL expressions that sum to the block log-odds."""

    suffixes: DataFrame
    blocked_share: float
    trees: tuple[str, ...]

    def features(self, urls: DataFrame) -> DataFrame:
        """Add lexical and suffix features to the output of `parse_urls`."""
        enriched = urls.join(self.suffixes, "suffix", "left")
        defaults = {"suffix_share": 0.0, "suffix_blocked_share": self.blocked_share}
        return enriched.fillna(defaults).withColumns(_lexical_features())


def parse_urls(df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Return `keep_columns` and `url`, with the parsed `host`, `path` and host `suffix`.

    The host runs from the first "://" to a "/", "?" or "#", with A-Z lower-cased, and the path from
    there to a "?" or "#". Both are empty if "://" is missing. A null URL is treated as empty.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    host = translate(host, letters.upper(), letters)
    parsed = df.select(
        *keep_columns, url.alias("url"), host.alias("host"), path.alias("path")
    )
    return parsed.withColumn("suffix", regexp_extract("host", _SUFFIX, 1))


def label_by_host_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Label each `url` as `blocked` if its host contains any of `terms` as a whole word.

    These weak labels allow training on a crawl that has no labelled URLs.
    """
    blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(terms)))
    return parse_urls(pages).select("url", blocked.alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    per_class: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a URL model on `labelled`, which has a `url` and a boolean `blocked` column.

    Suffix statistics use all labelled rows; null labels are ignored. The trees train on at most
    `per_class` distinct URLs per class, sampled by hash and weighted by class frequency.
    If either class is missing, no trees are trained and only rules can block a URL.
    """
    urls = parse_urls(labelled.filter(col("blocked").isNotNull()), "blocked")
    count_exprs = count("*").alias("n"), count_if("blocked").alias("bad")
    counts = stored(urls.groupBy("suffix").agg(*count_exprs), "suffixes")
    total, num_blocked = counts.agg(
        zeroifnull(F.sum("n")), zeroifnull(F.sum("bad"))
    ).first()
    blocked_share = num_blocked / max(total, 1)
    suffix_stats = counts.selectExpr(
        "suffix",
        f"n / {max(total, 1)} AS suffix_share",
        f"(bad + {_PRIOR_URLS * blocked_share}D) / (n + {_PRIOR_URLS}) AS suffix_blocked_share",
    )
    model = UrlModel(suffix_stats, blocked_share, trees=())
    if num_blocked in (0, total):
        return model

    allowed_urls, blocked_urls = (
        urls.filter(col("blocked") == label)
        .distinct()
        .orderBy(xxhash64("url"))
        .limit(per_class)
        for label in (False, True)
    )
    sample = stored(model.features(allowed_urls.union(blocked_urls)), "url-sample")
    return UrlModel(
        suffix_stats,
        blocked_share,
        _fit_boosted_trees(sample, blocked_share, num_trees, max_depth),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for each page.

    `rule` names the longest rule matching the `url`, which determines the verdict. Ties go to the
    longer host, then to the block rule. If no rule matches, the URL is blocked when the model's
    `block_score` is at least `threshold`. Rows are scored independently and are not deduplicated.
    """
    ranked_rules = sorted(rules, key=Rule.precedence, reverse=True)
    matches = (
        when(rule.fits(), lit([rule.name, rule.verdict])) for rule in ranked_rules
    )
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    log_odds = expr(" + ".join(model.trees) or "double('-Infinity')")
    scored = model.features(parse_urls(pages, "page_id")).withColumns(
        {"ruling": best_match, "block_score": 1 / (1 + exp(-log_odds))}
    )
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        col("ruling")[0].alias("rule"),
        coalesce(col("ruling")[1], model_verdict).alias("verdict"),
        "block_score",
    )


def _lexical_features() -> dict[str, Column]:
    def count_chars(column: Column | str, characters: str) -> Column:
        return length(column) - length(translate(column, characters, ""))

    def digit_ratio(column: str) -> Column:
        return count_chars(column, "0123456789") / greatest(length(column), lit(1))

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length("url"),
        "host_length": length("host"),
        "path_depth": count_chars("path", "/"),
        "host_depth": count_chars("host", "."),
        "host_hyphens": count_chars("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_chars(query, "&") + (query != "").cast("int"),
        "suffix_length": length("suffix"),
    }


def _entropy(column: str) -> Column:
    """Compute the character-level Shannon entropy of each string in `column`, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(column, character)), length(column))
        return acc - zeroifnull(probability * log2(probability))

    return aggregate(array_distinct(split(column, "")), lit(0.0), add_term)


def _fit_boosted_trees(
    sample: DataFrame, blocked_share: float, num_trees: int, max_depth: int
) -> tuple[str, ...]:
    """Fit a GBT classifier and convert each tree of the saved model to a SQL expression."""
    feature_names = [*_lexical_features(), "suffix_share", "suffix_blocked_share"]
    sample_blocked_share = sample.agg(avg(col("blocked").cast("int"))).first()[0]
    class_weight = when(col("blocked"), blocked_share / sample_blocked_share)
    # The sample is bounded, so a single partition trains fastest. Sorting makes it deterministic.
    training_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(sample.coalesce(1).sortWithinPartitions("url", "blocked"))
    training_df = training_df.select(
        "features",
        col("blocked").cast("double").alias("label"),
        class_weight.otherwise((1 - blocked_share) / (1 - sample_blocked_share)).alias(
            "weight"
        ),
    )
    gbt = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, weightCol="weight", seed=0
    )
    model_path = new_scratch_path(sample.sparkSession, "url-trees")
    model = gbt.fit(training_df)
    model.save(model_path)

    node_rows = sample.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    # The weighted tree outputs sum to half the log-odds, hence the factor of 2.
    return tuple(
        f"{2 * tree_weight!r}D * {_tree_to_sql(nodes, tree_id, 0, feature_names)}"
        for tree_id, tree_weight in enumerate(model.treeWeights)
    )


def _tree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_names: list[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.prediction!r}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"IF({feature_names[node.split.featureIndex]} <= {threshold!r}D, {left}, {right})"
