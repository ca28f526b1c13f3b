"""Quality filtering: text statistics, two fixed base checks, and a decision list learned from labelled documents.

Statistics and rules are evaluated with native Spark expressions in a single scan, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import let, unique_column_name, with_struct_fields
from meterhouse.llm.decision_lists import Rule, first_match, learn_rules

# Regex character classes used by the text statistics.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL, CAPITAL, PUNCTUATION, DIGIT = "[#*$%&|<>]", r"\p{Lu}", r"\p{P}", "[0-9]"

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    - ``n_words``, ``word_chars``: the number of words and their total length.
    - ``n_doubled_words``: words that equal the next word.
    - ``n_symbols``, ``n_capitals``, ``n_punctuation``, ``n_digits``: characters of each class.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier one.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            ),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(CAPITAL)),
            "n_punctuation": F.regexp_count(text, F.lit(PUNCTUATION)),
            "n_digits": F.regexp_count(text, F.lit(DIGIT)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                let(_windows(words), _count_repeated_words),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _windows(words: Column) -> Column:
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    return F.arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words in repeated windows. Candidates are prefiltered by hash, then sorted and compared exactly."""

    def count_from_hashes(hashes: Column) -> Column:
        candidates = F.transform(
            _duplicate_hash_positions(hashes),
            lambda i: F.struct(hashes[i], windows[i].alias("words"), i.alias("at")),
        )
        n_covered = let(
            let(F.sort_array(candidates), _repeat_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    return let(
        F.transform(windows, lambda window: F.shiftright(F.xxhash64(window), 32)),
        count_from_hashes,
    )


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of duplicate 32-bit hashes. Each hash and its position are packed into a long for sorting."""

    def filter_to_duplicates(packed: Column) -> Column:
        def has_same_hash(value: Column, other_index: Column) -> Column:
            return F.shiftright(value.bitwiseXOR(F.get(packed, other_index)), 32) == 0

        return F.filter(
            packed,
            lambda value, i: has_same_hash(value, i - 1) | has_same_hash(value, i + 1),
        )

    sorted_packed = F.sort_array(
        F.transform(hashes, lambda value, i: F.shiftleft(value, 32).bitwiseOR(i))
    )
    return F.transform(
        let(sorted_packed, filter_to_duplicates),
        lambda value: value.bitwiseAND(0xFFFFFFFF).cast("int"),
    )


def _zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(values, F.slice(values, 2, F.size(values)), combine)


def _repeat_starts(ordered: Column) -> Column:
    duplicate_pairs = _zip_with_next(
        ordered,
        lambda left, right: F.when(
            left.words == right.words, F.array(left.at, right.at)
        ),
    )
    return F.sort_array(
        F.flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )


def _count_covered_words(starts: Column) -> Column:
    word_counts = _zip_with_next(
        starts,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)


def _build_features(stats: Column) -> dict[str, Column]:
    """Build the features that rules can test. All are ratios, so that rules generalise across text lengths."""
    ratios = {
        "word_length": (stats.word_chars, stats.n_words),
        "symbols_per_word": (stats.n_symbols, stats.n_words),
        "punctuation_per_word": (stats.n_punctuation, stats.n_words),
        "capital_share": (stats.n_capitals, stats.word_chars),
        "digit_share": (stats.n_digits, stats.word_chars),
        "dup_line_share": (stats.n_dup_lines, stats.n_lines),
        "repeat_word_share": (stats.n_repeat_words, stats.n_words),
        "doubled_word_share": (stats.n_doubled_words, stats.n_words),
    }
    return {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in ratios.items()
    }


def _fails_base_checks(stats: Column) -> Column:
    return (stats.n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    )


def _with_verdict(stats: Column, rules: Sequence[Rule]) -> Column:
    failed = _fails_base_checks(stats)
    rule = first_match(rules, _build_features(stats))
    return (
        stats.withField("base_failed", failed)
        .withField("rule", rule)
        .withField("kept", ~failed & rule.isNull())
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels``, which has the columns ``doc_id`` and ``quality`` (0 means bad).

    At most ``max_examples`` labels are sampled by hash. Null labels, labels with no matching document and documents
    that already fail the base checks are ignored. No rules are returned unless both classes have examples.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality") == 0).alias("bad")
    ).dropna()
    sample_order = [F.xxhash64("doc_id"), "bad"]
    examples = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(
                valid_labels.distinct().orderBy(*sample_order).limit(max_examples)
            ),
            "doc_id",
        )
        .select(
            "doc_id",
            "bad",
            F.explode(F.array(text_statistics(F.col("text")))).alias("counts"),
        )
        .where(~_fails_base_checks(F.col("counts")))
    )
    features = _build_features(F.col("counts"))
    sample = examples.distinct().orderBy(*sample_order, "counts").limit(max_examples)
    rows = sample.withColumns(features).select("bad", *features).collect()
    return learn_rules(
        {name: [row[name] for row in rows] for name in features},
        [row.bad for row in rows],
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the :func:`text_statistics` of each row's ``text`` and the results of the quality checks.

    ``base_failed`` is true if the text has fewer than 20 words or over 30% of them are in repeated 8-grams, so null
    and empty texts fail. ``rule`` is the first of ``rules`` to reject the text, and ``kept`` is true if it passes the
    base checks and all rules. Each row is evaluated independently, including duplicates.
    """
    return with_struct_fields(
        docs,
        let(text_statistics(F.col("text")), lambda stats: _with_verdict(stats, rules)),
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with the input columns unchanged."""
    kept_col = unique_column_name(docs, "kept")
    evaluation = let(
        text_statistics(F.col("text")), lambda stats: _with_verdict(stats, rules)
    )
    return (
        with_struct_fields(docs, F.struct(evaluation.kept.alias(kept_col)))
        .where(F.col(kept_col))
        .drop(kept_col)
    )
