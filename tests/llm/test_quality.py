import random
import re
from collections import Counter

from meterhouse.llm.decision_lists import Condition, learn_rules
from meterhouse.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from meterhouse.llm.queries import document_quality
from meterhouse.llm.statements import BASE_QUALITY_SQL
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    text,
)
from tests.support import sort_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(doc_text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(doc_text)
    lines = [line for line in doc_text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(doc_text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b\n", "a\x0b", "#\u00a0 ", "\n", "b\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 6)], k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        text(1, 30_000) + " " + text(1, 500),
    ]
    rows = collect_sorted_by_id(evaluate_quality(documents(spark, texts), []))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        reference_quality_counts(doc_text or "") for doc_text in texts
    ]


def test_base_checks_at_threshold_boundaries(spark):
    def make_repetitive_text(num_filler_words):
        return f"{text(1, 15)} {text(2, num_filler_words)} {text(1, 15)}"

    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(
                spark,
                [
                    text(1, 19),
                    text(1, 20),
                    make_repetitive_text(69),
                    make_repetitive_text(70),
                ],
            ),
            [],
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
    ] * 2


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = random.Random(2)
    features = {name: [rng.random() for _ in range(3000)] for name in "xyzw"}
    true_labels = [
        (x > 0.6 and y <= 0.4) or z > 0.9 for x, y, z, _ in zip(*features.values())
    ]
    rules = learn_rules(
        features, [label != (rng.random() < 0.02) for label in true_labels]
    )

    def is_satisfied(condition, i):
        return (features[condition.feature][i] > condition.threshold) == condition.above

    predictions = [
        any(all(is_satisfied(condition, i) for condition in rule) for rule in rules)
        for i in range(len(true_labels))
    ]
    assert sum(map(bool.__eq__, predictions, true_labels)) > 0.98 * len(true_labels)
    assert any(
        {("x", True), ("y", False)}
        <= {(condition.feature, condition.above) for condition in rule}
        for rule in rules
    )


def test_uninformative_examples_produce_no_rules():
    assert learn_rules({"x": []}, []) == []
    assert learn_rules({"x": list(range(30))}, [True] * 30) == []
    assert learn_rules({"x": [1.0] * 30}, [True, False] * 15) == []


def test_learned_rules_reject_similar_unlabelled_documents(spark):
    texts = [
        text(doc_id).upper() if doc_id % 4 == 0 else text(doc_id)
        for doc_id in range(80)
    ]
    edge_case_labels = [(0, 0), (None, 0), (1, None), (999, 0)]
    labels_df = make_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(40)] + edge_case_labels,
        support.SCHEMAS["labels"],
    )
    docs = documents(spark, [*texts, None])
    rules = learn_quality_rules(docs, labels_df)
    assert [condition.feature for rule in rules for condition in rule] == [
        "capital_share"
    ]
    assert [
        row.doc_id for row in collect_sorted_by_id(filter_by_quality(docs, rules))
    ] == [doc_id for doc_id in range(80) if doc_id % 4]


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("capital_share", True, 0.5),),
        (Condition("word_length", True, 3),),
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, [text(1).upper(), text(1)]), rules)
    )
    assert [row.rule for row in rows] == ["capital_share > 0.5", "word_length > 3"]


def test_filter_preserves_duplicates_and_columns_without_python_udfs_or_shuffles(
    spark, capsys
):
    docs = support.with_conflicting_columns(
        documents(spark, [text(1, 20_000), "short"]), "kept", "n_words"
    )
    filtered_df = filter_by_quality(docs.union(docs), [])
    assert filtered_df.collect() == [collect_sorted_by_id(docs)[0]] * 2
    assert not re.search("Python|Exchange", support.get_query_plan(filtered_df, capsys))


def test_sample_matches_reference_sql_and_labels(spark, sample):
    data_dir = sample("sf0.01")
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, data_dir).collect()
    }
    assert sort_rows(row[:7] for row in rows_by_id.values()) == support.query_duckdb(
        data_dir, BASE_QUALITY_SQL
    )
    labels = [
        label
        for label in support.stored(data_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    ) > 0.99 * len(labels)
