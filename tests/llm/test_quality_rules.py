import random
from collections import Counter

from marketloom.llm.quality_rules import Rule, Threshold, apply_rules, learn_rules
from marketloom.llm.queries import held_out, read_table, rule_verdicts
from marketloom.operators.summaries import create_dataframe
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_clashing_columns,
    split_words,
)

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, values):
    return create_dataframe(spark, list(enumerate(values)), "doc_id long, label int")


def test_counts_match_brute_force_on_random_texts_and_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é ", "b\n", "\n", " ", "#<", "\r", "\u00a0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 80))))
        for doc_id in range(500)
    ] + EDGE_CASE_ROWS
    result = apply_rules(with_clashing_columns(documents(spark, rows)), [])
    expected = [(row[0], *brute_force(row[1]), None, "mine") for row in rows]
    assert Counter(
        collect_rows(result, "doc_id", *BASE, "broken_rule", "kept")
    ) == Counter(expected)


def test_reports_first_matching_rule(spark):
    too_short = Threshold("words", "<=", 2)
    mostly_uppercase = Threshold("capital_share", ">", 0.5)
    docs = documents(spark, ["AB CD", "ab cd", "A B C", "AB cd", None])
    result = sorted(
        collect_rows(
            apply_rules(
                docs, [Rule((too_short, mostly_uppercase)), Rule((too_short,))]
            ),
            "doc_id",
            "broken_rule",
        )
    )
    first_rule = "words <= 2 and capital_share > 0.5"
    second_rule = "words <= 2"
    assert [rule for _, rule in result] == [
        first_rule,
        second_rule,
        None,
        second_rule,
        second_rule,
    ]


def test_learns_conjunction_and_threshold_despite_label_noise(spark):
    rng = random.Random(0)
    texts, true_labels = [], []
    for _ in range(3000):
        has_uppercase, has_digits, is_long = (
            rng.random() < 0.4,
            rng.random() < 0.4,
            rng.random() < 0.1,
        )
        alphabet = ("ABCDEF" if has_uppercase else "abcdef") + (
            "012" if has_digits else "xyz"
        )
        texts.append(
            " ".join(
                "".join(rng.choices(alphabet, k=5))
                for _ in range(rng.randint(20, 50) + 100 * is_long)
            )
        )
        true_labels.append(int(not (has_uppercase and has_digits or is_long)))
    docs = documents(spark, texts)
    rules = learn_rules(
        docs,
        labels(spark, [label ^ (rng.random() < 0.04) for label in true_labels[:2000]]),
    )
    assert len(rules) == 2
    held_out_rows = collect_rows(
        apply_rules(docs, rules).where("doc_id >= 2000"), "doc_id", "broken_rule"
    )
    assert (
        sum((rule is None) == true_labels[doc_id] for doc_id, rule in held_out_rows)
        >= 985
    )


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    predictions = rule_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pdf = predictions.where(held_out()).toPandas()
    assert list(pdf.base_failed) == list(
        (pdf.n_words < 10) | (5 * pdf.n_repeat_words > pdf.n_words)
    )
    assert not pdf.kept[pdf.base_failed].any()
    assert (pdf.kept == pdf.quality)[~pdf.base_failed].groupby(
        pdf.quality
    ).mean().min() >= 0.9


def test_learns_no_rules_without_separable_classes(spark):
    empty_docs = documents(spark, [])
    identical_docs = documents(spark, ["same"] * 20)
    assert (
        learn_rules(empty_docs, labels(spark, []))
        == learn_rules(identical_docs, labels(spark, [0] * 20))
        == []
    )
    assert learn_rules(identical_docs, labels(spark, [0, 1] * 10)) == []
    assert apply_rules(empty_docs, []).collect() == []
