"""A text quality classifier based on a sparse ensemble of interpretable rules (RuleFit).

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the root of a shallow
tree is a candidate rule over text statistics, and L1 regularization selects a small subset. The selected rules compile
to a single column expression, so scoring needs no shuffle and no Python UDF.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once, bind_once
from tillhouse.llm.documents import pack_rows, unpack_rows, text_or_empty, split_words
from tillhouse.sources.scratch import checkpoint_to_scratch

# Each of these statistics is the fraction of a text's characters that match the character class.
_CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "stop_share": "[.,]",
    "symbol_share": r"[!#$%&*+<=>@\\^_`{|}~]",
}
_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


def text_statistics(text: Column) -> Column:
    """Return a struct of non-null numeric features for the full text. Ratios with a zero denominator are zero."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        n_chars = parts["chars"]
        n_words, n_lines = F.size(words), F.size(lines)
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        statistics = {
            "words": n_words.cast("double"),
            "chars_per_word": safe_divide(n_chars, n_words),
            "words_per_line": safe_divide(n_words, n_lines),
            # On a log scale, the type-token ratio of ordinary prose is nearly independent of its length.
            "word_variety": safe_divide(
                F.log1p(F.size(F.array_distinct(words))), F.log1p(n_words)
            ),
            "stutter_share": safe_divide(F.size(consecutive_repeats), n_words),
            "repeated_line_share": safe_divide(
                n_lines - F.size(F.array_distinct(lines)), n_lines
            ),
        } | {
            name: safe_divide(F.regexp_count(text, F.lit(pattern)), n_chars)
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        return F.struct(*(value.alias(name) for name, value in statistics.items()))

    lines = F.array_remove(F.split(text, "\n"), "")
    return bind_once(
        F.struct(
            split_words(text).alias("words"),
            lines.alias("lines"),
            F.length(text).alias("chars"),
        ),
        compute_statistics,
    )


class Condition(NamedTuple):
    """A split condition: `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


# A rule matches when all of its conditions are true.
Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of good quality as an expression over a `text_statistics` column."""
        terms = (
            weight * _evaluate_rule(rule, statistics)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *rules])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    num_trees: int = 16,
    max_depth: int = 3,
    reg_param: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble to the binary `quality` column of `labels`, joined to `documents` on `doc_id`.

    Trains on at most `max_examples` labelled documents, sampled by a hash of their ids. A larger `reg_param` selects
    fewer rules. Labels that are null, neither 0 nor 1, or have no matching document are ignored. Duplicate labels count
    once, and conflicting labels once each. If either class is missing, the model predicts the smoothed base rate.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    rules = (
        _generate_candidate_rules(examples, num_trees, max_depth)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})

    indicators = F.array(
        *(_evaluate_rule(rule, F.col("statistics")) for rule in rules)
    ).alias("features")
    weighted_examples = (
        examples.groupBy("label", indicators)
        .count()
        .withColumn("features", array_to_vector(F.col("features")))
    )
    lasso = LogisticRegression(
        elasticNetParam=1,
        regParam=reg_param,
        standardization=False,
        weightCol="count",
        maxIter=50,
    )
    # There are few distinct feature vectors, so use one partition to cut task overhead in each solver iteration.
    model = lasso.fit(checkpoint_to_scratch(weighted_examples.coalesce(1)))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    documents: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (the probability of good quality) and `predicted` (1 if `score >= threshold`, otherwise 0).

    The score depends only on the row's `text`, which is never truncated. Null text is treated as empty, and duplicate
    rows get the same score. Existing `score` and `predicted` columns are overwritten. Empty input gives empty output.
    """
    featurized = pack_rows(
        documents, evaluate_once(text_statistics(text_or_empty())).alias("_statistics")
    )
    scored = featurized.withColumn("score", ensemble.probability(F.col("_statistics")))
    return unpack_rows(
        scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")),
        ["score", "predicted"],
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `label` and `statistics` for a sample. Ids are sampled first so only the sampled texts are featurized."""
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = checkpoint_to_scratch(
        matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurized = texts.select(
        "doc_id", "label", text_statistics(text_or_empty()).alias("statistics")
    )
    return checkpoint_to_scratch(
        featurized.orderBy(F.xxhash64("doc_id"), "label", "statistics")
        .limit(max_examples)
        .drop("doc_id")
    )


def _generate_candidate_rules(
    examples: DataFrame, num_trees: int, max_depth: int
) -> list[Rule]:
    """Fit a random forest and return each distinct root-to-node path as a rule."""
    feature_names = examples.select("statistics.*").columns
    features = array_to_vector(
        F.array(*(F.col("statistics")[name] for name in feature_names))
    ).alias("features")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=1024, seed=1
    )
    rules, path = set(), {}
    debug_string = forest.fit(examples.select("label", features)).toDebugString
    for indent, feature_index, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], comparison == ">", float(threshold)
        )
        rules.add(tuple(sorted(path.values())))
    return sorted(rules)
