"""Quality scores from a sparse ensemble of readable rules.

Shallow decision trees over text statistics propose rules (each path from a
root is a conjunction of comparisons); a lasso logistic regression keeps the
few that matter.  The result is one Spark column expression per model, so
scoring runs inside the scan that reads the texts.
"""

from __future__ import annotations

import functools
import operator
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import settle
from shoplens.llm.toxicity import held_out

STATISTICS = (
    "characters", "words", "doubled_share", "word_length", "symbols_per_word", "bars_per_word", "capital_share",
    "digit_share", "lines_per_word", "distinct_share",
)
#: A document is kept from this score on.
KEEP_FROM = 0.5


def text_statistics(text: Column) -> Column:
    """Statistics of the whole text as an array in the order of ``STATISTICS``; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    n_words = F.size(words).cast("double")
    characters = F.length(text).cast("double")
    size = F.greatest(characters, F.lit(1.0))
    return F.array(
        characters,
        n_words,
        F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s\1(?!\S)")) / n_words,
        characters / n_words,
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / n_words,
        F.regexp_count(text, F.lit(r"\|")) / n_words,
        F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
        F.regexp_count(text, F.lit(r"\p{N}")) / size,
        F.regexp_count(text, F.lit("\n")) / n_words,
        F.size(F.array_distinct(words)) / n_words,
    )


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (statistic index, is it at most, threshold)."""

    parts: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: Column) -> Column:
        tests = [statistics[i] <= F.lit(at) if below else statistics[i] > F.lit(at) for i, below, at in self.parts]
        return functools.reduce(operator.and_, tests)

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {'<=' if below else '>'} {at:.6g}" for i, below, at in self.parts)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Probability of good quality."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(described: str) -> set[Rule]:
    """Every path from a root to a node below it, from a tree model's description."""
    rules, path = set(), []
    for line in described.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (int(found[2]), found[3] == "<=", float(found[4])))]
            rules.add(Rule(tuple(sorted({part for _, part in path}))))
    return rules


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001
) -> RuleEnsemble:
    """Fit on at most ``max_examples`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id and quality (0 or 1; rows with NULL are ignored).
    With labels of one kind only, the score is their share.
    """
    labelled = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.col("quality").cast("double").alias("label"), text_statistics(F.col("text")).alias("statistics")
    )
    # Every task reads its part of the documents; only the few statistics found are put together.
    examples = settle(examples).coalesce(8).withColumn("features", array_to_vector("statistics"))
    seen = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(20.0 if 0.0 not in seen else -20.0, {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="all", subsamplingRate=0.7)
    rules = sorted(tree_rules(forest.fit(examples).toDebugString), key=lambda rule: rule.parts)
    held = F.array(*[rule.column(F.col("statistics")).cast("double") for rule in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False)
    fitted = lasso.fit(settle(examples.select("label", array_to_vector(held).alias("features"))))
    kept = {rule: weight for rule, weight in zip(rules, fitted.coefficients.toArray().tolist()) if weight}
    return RuleEnsemble(float(fitted.intercept), kept)


def with_quality(docs: DataFrame, model: RuleEnsemble, column: str = "quality_score") -> DataFrame:
    """Add the score (0 to 1) of every whole text; an existing column of that name is replaced."""
    return docs.withColumn(column, F.transform(F.array(text_statistics(F.col("text"))), model.score)[0])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the held-out third of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = with_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
