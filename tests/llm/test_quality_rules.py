"""Test quality rule counts against a reference implementation, and perplexities against a textbook Kneser-Ney model."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tillhouse.llm import queries
from tillhouse.llm.ngram_model import (
    fit_ngram_model,
    select_language_texts,
    limit_arrow_batch_size,
)
from tillhouse.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules

SCHEMA = "doc_id long, text string, lang string"


def reference_counts(text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in text_bytes),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


class KneserNey:
    """Dictionary-based reference implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts: list[str], order: int, min_count: int) -> None:
        self.order, self.min_count = order, min_count
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.frequency = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.counts = Counter(ngrams) + Counter(
            ngram[1:] for ngram in self.frequency if len(ngram) > 1
        )
        self.classes = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.following = defaultdict(list)
        for ngram in self.counts:
            self.following[ngram[:-1]].append(ngram)

    def grams(self, text: str) -> list[tuple]:
        tokens = ["<s>"] * (self.order - 1) + text.split() + ["</s>"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discounted(self, ngram: tuple) -> float:
        if self.frequency[ngram] < self.min_count:
            return 0
        bucket = min(self.counts[ngram], 3)
        count_of_counts = [self.classes[len(ngram), count] for count in range(5)]
        scale = count_of_counts[1] and count_of_counts[1] / (
            count_of_counts[1] + 2 * count_of_counts[2]
        )
        discount = (
            count_of_counts[bucket]
            and bucket
            - (bucket + 1)
            * scale
            * count_of_counts[bucket + 1]
            / count_of_counts[bucket]
        )
        return self.counts[ngram] - (discount if 0 < discount < bucket else bucket / 2)

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        if not (context_ngrams := self.following[ngram[:-1]]):
            return lower_order_prob
        total = sum(self.counts[context_ngram] for context_ngram in context_ngrams)
        return (
            self.discounted(ngram) / total
            + (1 - sum(map(self.discounted, context_ngrams)) / total) * lower_order_prob
        )

    def perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def zipf_text(rng: random.Random, language: str | None, num_words: int) -> str:
    return " ".join(
        f"{language}{int(rng.paretovariate(0.4))}" for _ in range(num_words)
    )


@pytest.mark.parametrize(
    ("order", "min_count", "broadcast_ngrams"), [(3, 1, 40), (2, 3, 0)]
)
def test_perplexity_matches_reference_on_training_and_unseen_texts(
    spark, order, min_count, broadcast_ngrams
):
    rng = random.Random(order)
    languages = ["en", None] * 40
    rows = [(i, zipf_text(rng, lang, i % 37), lang) for i, lang in enumerate(languages)]
    training_rows = rows[:60] + rows[:5]
    model = fit_ngram_model(
        select_language_texts(table(spark, SCHEMA, training_rows)),
        order,
        min_count,
        2,
        broadcast_ngrams,
    )
    result_df = apply_quality_rules(
        table(spark, SCHEMA, [*rows, *rows[:5], (99, generate_text(1, 20), "new")]),
        model=model,
    )
    actual = {
        doc_id: values
        for doc_id, *values in to_normalized_tuples(
            result_df.select("doc_id", "perplexity", "kept")
        )
    }

    assert actual[99] == [None, True]
    for language in set(languages):
        reference_model = KneserNey(
            [text for _, text, lang in training_rows if lang == language],
            order,
            min_count,
        )
        expected = {
            doc_id: reference_model.perplexity(text)
            for doc_id, text, lang in rows
            if lang == language
        }
        assert {doc_id: actual[doc_id][0] for doc_id in expected} == pytest.approx(
            expected, rel=1e-4
        )


def test_upper_and_lower_perplexity_bounds_are_per_language(spark):
    rng = random.Random(1)
    typical_rows = [(i, zipf_text(rng, "en", 300), "en") for i in range(300)]
    high_entropy_rows = [(300 + i, generate_text(i, 300), "de") for i in range(50)]
    gibberish_row = (1000, generate_text(1000, 300), "en")
    templated_rows = [
        (2000 + i, f"{i} {generate_text(2000, 300)}", "en") for i in range(40)
    ]
    result_df = apply_quality_rules(
        table(
            spark,
            SCHEMA,
            [*typical_rows, *high_entropy_rows, gibberish_row, *templated_rows],
        )
    )
    rejected_df = result_df.where("NOT kept").selectExpr(
        "doc_id", "base_failed", "perplexity > max_perplexity"
    )
    assert_rows_equal(
        rejected_df,
        [(1000, False, True), *((row[0], False, False) for row in templated_rows)],
    )


def test_large_duplicate_group_does_not_widen_perplexity_bounds(spark):
    # All texts, including the gibberish, are synthetic. Duplicates are a third of a large language and most of a small one.
    rng, texts = random.Random(2), []
    languages = {
        "en": (600, False),
        "de": (60, False),
        "fr": (600, True),
        "es": (60, True),
    }
    for lang, (num_typical, use_near_duplicates) in languages.items():
        texts += [(zipf_text(rng, lang, 300), lang) for _ in range(num_typical)]
        original_words = zipf_text(rng, lang, 100).split()
        for i in range(300):
            words = original_words.copy()
            if use_near_duplicates:
                words[rng.randrange(len(words))] = f"edit{i}"
            texts.append((" ".join(words), lang))
    gibberish_rows = [
        (-i, generate_text(i, 300), lang) for i, lang in enumerate(languages, 1)
    ]
    result_df = apply_quality_rules(
        table(
            spark,
            SCHEMA,
            [*gibberish_rows, *((i, *text) for i, text in enumerate(texts))],
        )
    )
    high_perplexity_df = result_df.where("perplexity > max_perplexity").select(
        "doc_id", "kept"
    )
    assert_rows_equal(high_perplexity_df, [(row[0], False) for row in gibberish_rows])


def test_filler_is_rejected_and_duplicates_do_not_lower_their_own_perplexity(spark):
    # The texts are synthetic. Filler texts are sampled from the ten most frequent words and are all distinct.
    rng = random.Random(3)
    vocabulary = [f"w{rank}" for rank in range(5000)]
    weights = [1 / (rank + 1) for rank in range(5000)]
    typical_texts = [
        " ".join(rng.choices(vocabulary, weights, k=300)) for _ in range(150)
    ]
    filler_texts = [" ".join(rng.choices(vocabulary[:10], k=300)) for _ in range(20)]
    duplicate_counts = {
        " ".join(rng.choices(vocabulary, weights, k=60)): count for count in (2, 3, 85)
    }
    texts = [*filler_texts, *typical_texts, *Counter(duplicate_counts).elements()]
    rows = [(min(i, len(texts) - 5), text, "en") for i, text in enumerate(texts)]
    actual = to_normalized_tuples(
        apply_quality_rules(table(spark, SCHEMA, rows)).select(
            "text", "perplexity", "kept"
        )
    )

    assert sorted(text for text, _, kept in actual if not kept) == sorted(filler_texts)
    for duplicate_text, count in duplicate_counts.items():
        reference_model = KneserNey(
            [duplicate_text, *(text for text in texts if text != duplicate_text)], 2, 3
        )
        reference_model.classes = KneserNey(texts, 2, 3).classes
        expected = [reference_model.perplexity(duplicate_text)] * count
        assert [
            perplexity for text, perplexity, _ in actual if text == duplicate_text
        ] == pytest.approx(expected, rel=1e-4)


def test_arrow_batches_stay_within_size_limit(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    docs_df = spark.range(1200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 10000) AS text", "'en' AS lang"
    )
    original_conf = spark.conf.getAll
    result_df = apply_quality_rules(docs_df.mapInArrow(check_batch_sizes, SCHEMA))
    assert spark.conf.getAll == original_conf
    with limit_arrow_batch_size(spark):
        assert_rows_equal(
            result_df.select("n_words", "word_chars", "kept"),
            [(1, 10_000, False)] * 1200,
        )


def test_edge_case_rows(spark):
    repeated_ngram = "a b c d e " * 2
    boundary_cases = [
        (30, repeated_ngram + generate_text(1, 40)),
        (31, repeated_ngram + generate_text(1, 39)),
        (32, generate_text(1, 10)),
        (33, generate_text(1, 9)),
    ]
    documents = [
        *edge_case_documents(),
        *boundary_cases,
        (34, "x #\n\n \n\n \nx #\nx # \n<x|>\nx #"),
    ]
    rows = [
        (doc_id, text, None if len(text or "") % 3 else "en")
        for doc_id, text in documents
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(table(spark, SCHEMA, rows))
    )
    actual_df = result_df.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "base_failed AND kept",
        "perplexity >= 1",
    )
    assert_rows_equal(
        actual_df,
        [(doc_id, *reference_counts(text), False, True) for doc_id, text in documents],
    )


def test_empty_input(spark):
    assert_rows_equal(apply_quality_rules(table(spark, SCHEMA, [])), [])


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, data_dir
):
    actual = {
        doc_id: values
        for doc_id, *values in to_normalized_tuples(
            queries.quality_verdicts(spark, data_dir)
        )
    }
    expected = {
        doc_id: reference_counts(text)
        for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text")
    }
    assert {doc_id: tuple(values[:6]) for doc_id, values in actual.items()} == expected
    labels = read_input_rows(data_dir, "labels", "doc_id", "quality")
    kept_flags = [
        actual[doc_id][6]
        for doc_id, quality in labels
        if quality and not expected[doc_id][5]
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)
