"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from meterhouse.llm.privacy import DisclosureConfig, sanitise
from meterhouse.llm.queries import personal_data
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    text,
)

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@._- +(a0٣😀",
    "a@b",
    "b.c",
    "1.2",
    ".255",
    ".256",
    "+4",
    "5550100",
    CARD_NUMBER,
]


def reference_pii_matches(doc_text):
    def passes_luhn_check(digits):
        return (
            sum(
                int("0246813579"[d]) if i % 2 else d for i, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, doc_text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_linear_scan_matches_reference_regexes(fragments):
    assert find_identifiers("".join(fragments)) == reference_pii_matches(
        "".join(fragments)
    )


def test_scans_long_character_runs_in_one_pass():
    runs = [
        "a" * 10**6,
        "1" * 10**6,
        "a@" * 10**5,
        "+1" + " " * 10**6,
        "0" * 10**4 + "1.2.3.4",
    ]
    assert [kind for kind, _, _ in find_identifiers(" x ".join(runs))] == ["ip"]


def test_masks_identifiers_and_leaves_other_rows_unchanged(spark):
    pii_fields = (
        f"😀 ann@mail.test, 10.0.0.1 or {CARD_NUMBER}; +1 (555) 010-0100, 1.2.3.4@mail.test",
    )
    rows = [
        (None, *pii_fields),
        (1, *pii_fields),
        (1, *pii_fields),
        *((2, doc_text) for doc_text in EDGE_CASE_TEXTS),
    ]
    docs = support.with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING"), "spans"
    )
    result = collect_sorted_by_id(sanitise(docs))
    assert [row.sanitised for row in result[:3]] == [
        "😀 [EMAIL], [IP] or [CARD]; [PHONE], [IP]"
    ] * 3
    assert list(map(tuple, result[0].spans)) == reference_pii_matches(*pii_fields)
    assert all(row.sanitised == row.text and row.spans == [] for row in result[3:])
    assert len(result) == len(rows) and support.preserves_conflicting_columns(result)


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    """The email appears in 2 of 100 documents. Terms in 2, 4 and 50 documents disclose 100%, 82% and 18% of it."""
    pii_texts = [
        f"Marwick of Zyx9town sails 0boats ann@mail.test once {text(1)} Zyx9town",
        "marwick zyx9town 0boats sails ANN@mail.test twice",
    ]
    clean_texts = ["0boats"] * 2 + ["sails market"] * 48 + ["nothing"] * 48
    docs = documents(spark, pii_texts + clean_texts)
    first_row, *other_rows = collect_sorted_by_id(sanitise(docs))
    assert (
        first_row.sanitised
        == f"Mar* of [TERM] sails 0boats [EMAIL] once {text(1)} [TERM]"
    )
    assert [
        (span.kind, first_row.text[span.start : span.end]) for span in first_row.spans
    ] == [
        ("email", "ann@mail.test"),
        ("term", "Marwick"),
        ("term", "Zyx9town"),
        ("term", "Zyx9town"),
    ]
    low_threshold_rows = collect_sorted_by_id(
        sanitise(docs, DisclosureConfig(threshold=0.8))
    )
    assert low_threshold_rows[1].sanitised == "mar* [TERM] [TERM] sails [EMAIL] twice"
    assert (
        [row.sanitised for row in low_threshold_rows[2:]]
        == clean_texts
        == [row.sanitised for row in other_rows[1:]]
    )


def test_scores_and_masks_terms_regardless_of_distance_from_identifier(spark):
    """Marwick is adjacent to its email in all but one text. Quillon is always at least 200 words from its email."""
    near_texts = [f"Marwick ann@mail.test {text(seed, 5)}" for seed in range(9)]
    far_texts = [
        f"Marwick {'and ' * 200}ann@mail.test",
        *(f"bob@mail.test {'and ' * n}Quillon" for n in (200, 201)),
    ]
    clean_texts = ["market and quiet"] * 200
    result = [
        row.sanitised
        for row in collect_sorted_by_id(
            sanitise(documents(spark, near_texts + far_texts + clean_texts))
        )
    ]
    assert result[:9] == [f"Mar* [EMAIL] {text(seed, 5)}" for seed in range(9)]
    assert result[9:12] == [
        f"Mar* {'and ' * 200}[EMAIL]",
        *(f"[EMAIL] {'and ' * n}Qui*" for n in (200, 201)),
    ]
    assert result[12:] == clean_texts


def test_sample_digests_match_reference_regexes(spark, sample):
    data_dir = sample("sf0.01")
    rows_by_id = {row.doc_id: row for row in personal_data(spark, data_dir).collect()}
    for document in support.stored(data_dir, "documents"):
        row, spans = rows_by_id[document["doc_id"]], reference_pii_matches(
            document["text"]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert spans or not row.spans
