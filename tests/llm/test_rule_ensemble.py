"""Test the quality classifier on held-out labels and edge-case rows."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_input_rows,
    table,
)
from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tillhouse.llm import queries
from tillhouse.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
)
from tillhouse.llm.tables import read_training_labels

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_text_statistics(spark):
    statistics = (
        spark.range(1).select(text_statistics(F.lit("É É 7#.\n\nÉ É 7#."))).first()[0]
    )
    assert statistics.asDict() == pytest.approx(
        {
            "words": 6,
            "chars_per_word": 16 / 6,
            "words_per_line": 3,
            "word_variety": math.log(3) / math.log(7),
            "stutter_share": 2 / 6,
            "repeated_line_share": 1 / 2,
            "capital_share": 4 / 16,
            "digit_share": 2 / 16,
            "stop_share": 2 / 16,
            "symbol_share": 2 / 16,
        }
    )


def test_rules_compile_to_a_logistic_score(spark):
    rule = (Condition("words", True, 2), Condition("digit_share", False, 0.1))
    ensemble = RuleEnsemble(0.0, {rule: math.log(3)})
    scored_df = score_quality(
        create_corpus_df(spark, [(1, "a b c"), (2, "a b"), (3, "a b 3"), (4, None)]),
        ensemble,
    )
    assert_rows_equal(
        scored_df.select("doc_id", "score", "predicted"),
        [(1, 0.75, 1), (2, 0.5, 0), (3, 0.5, 0), (4, 0.5, 0)],
    )
    assert str(ensemble) == "+0.000 always\n+1.099 if words > 2 and digit_share <= 0.1"


def test_edge_case_rows_and_labels(spark):
    high_quality_rows = [(1000 + i, generate_text(i, 20 + i)) for i in range(60)]
    low_quality_rows = [
        (2000 + i, generate_text(i, 20 + i).replace(" ", " ### ")) for i in range(60)
    ]
    labels = [
        (doc_id, int(doc_id < 2000))
        for doc_id, _ in high_quality_rows[::2] + low_quality_rows[::2]
    ]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 0),
        (1000, 1),
        (7, 1),
        (4, 0),
        (4, 1),
    ]
    rows = [*edge_case_documents(), *high_quality_rows, *low_quality_rows]
    ensemble = fit_rule_ensemble(
        create_corpus_df(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )
    scores = to_normalized_tuples(
        score_quality(create_corpus_df(spark, rows), ensemble).select("doc_id", "score")
    )

    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    assert all(
        (dict(scores)[doc_id] >= 0.7) == (doc_id < 2000)
        for doc_id, _ in high_quality_rows + low_quality_rows
    )


def test_single_class_labels_yield_base_rate_of_capped_sample(spark):
    docs_df = create_corpus_df(spark, enumerate("abcdefgh"))
    labels_df = table(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(8)])
    assert fit_rule_ensemble(docs_df, labels_df, max_examples=3) == RuleEnsemble(
        math.log(4), {}
    )


def test_empty_input(spark):
    ensemble = fit_rule_ensemble(
        create_corpus_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert ensemble == RuleEnsemble(0, {})
    assert_rows_equal(score_quality(create_corpus_df(spark, []), ensemble), [])


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    expected = [
        row
        for row in read_input_rows(data_dir, "labels", "doc_id")
        if not is_held_out(*row)
    ]
    assert_rows_equal(read_training_labels(spark, data_dir).select("doc_id"), expected)


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    predictions = {
        doc_id: values
        for doc_id, *values in to_normalized_tuples(
            queries.quality_scores(spark, data_dir)
        )
    }
    assert len(predictions) == len(read_input_rows(data_dir, "documents", "doc_id"))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.7)
        for doc_id, (held_out, score, predicted) in predictions.items()
    )
    labels = read_input_rows(data_dir, "labels", "doc_id", "quality")
    correct_flags = [
        predictions[doc_id][2] == quality
        for doc_id, quality in labels
        if is_held_out(doc_id)
    ]
    assert sum(correct_flags) >= 0.97 * len(correct_flags)
