"""A quality classifier made of few readable rules over text statistics.

A random forest is grown on labelled texts. The path to each of its nodes is a rule: a conjunction of
thresholds on statistics. A logistic regression with lasso penalty weighs the rules and leaves most of
them at zero. The rest become one Spark column expression, so scoring runs without Python or a model file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import WORD, read_documents
from tallyline.sources.tables import saved

#: Bound of the labelled rows that the model is fitted on; with more labels, a share drawn by hash is used.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002
SHARES = 1_000_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares and means that tell prose from junk, all 0 for a text without words."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.regexp_count(text, F.lit(WORD)), F.split(text, "\n")
    chars = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")

    def left_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    return {
        "log_words": F.log1p(words.cast("double")),
        "word_length": share(chars, words),
        "capitals": share(F.length(text) - left_without(r"\p{Lu}+"), chars),
        "letters": share(F.length(text) - left_without(r"\p{L}+"), chars),
        "digits": share(F.length(text) - left_without(r"\p{N}+"), chars),
        "sentence_ends": share(F.regexp_count(text, F.lit(r"[.!?](\s|$)")), words),
        "repeated_lines": share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        "different_words": share(F.size(F.array_distinct(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))), words),
    }


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def tree_rules(tree: str, names: list[str]) -> set[Rule]:
    """The paths to all nodes of a tree, given as Spark prints it, each condition once."""
    rules, path = set(), []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, Condition(names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def fires(rule: Rule) -> Column:
    return reduce(Column.__and__, (condition.holds() for condition in rule)).cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, over columns named as the statistics."""
        total = sum((F.lit(w) * fires(rule) for rule, w in sorted(self.weights.items())), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(labelled: DataFrame, names: list[str], seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble to rows of statistics with a column ``label`` (0 or 1).

    Without labels, or with only one kind of them, there are no rules: the score is 0.5 or that label.
    """
    ones, rows = labelled.agg(F.sum("label"), F.count("*")).first()
    if not rows or ones in (0, rows):
        return RuleEnsemble(0.0 if not rows else 20.0 if ones else -20.0, {})
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird",
                                    seed=seed).fit(assembled)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    if not rules:
        return RuleEnsemble(0.0, {})
    fired = labelled.select("label", *(fires(rule).alias(f"r{n}") for n, rule in enumerate(rules)))
    vectors = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(vectors)
    return RuleEnsemble(float(model.intercept),
                        {rule: float(w) for rule, w in zip(rules, model.coefficients) if w})


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document for quality: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    ``labels`` has doc_id and quality (0 or 1). Rows for which ``held_out``, an expression of doc_id, is
    true take no part in fitting; nor do documents without an id or label. Null texts count as empty.
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    described = saved(docs.select("doc_id", held_out.alias("held_out"), *(c.alias(n) for n, c in statistics.items())),
                      "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    usable = known.withColumn("held_out", held_out).where("not held_out")
    share = min(SHARES, SHARES * TRAINING_ROWS // max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < share).select("doc_id", "label")
    model = fit_rules(saved(described.join(drawn, "doc_id").select("label", *names).coalesce(8), "training"), names)
    scored = described.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_quality(read_documents(spark, folder), labels, held_out)
