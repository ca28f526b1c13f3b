"""Information-theoretic sanitisation: redact personal data (PII) and the terms that could disclose it.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016). Every
identifier in the corpus is a protected entity. An entity that occurs in ``n(e)`` of ``N`` documents has information
content ``log(N / n(e))``. A term reveals ``log(N * n(e, t) / (n(e) * n(t)))`` of it, their pointwise mutual information
(PMI), where ``n(t)`` documents contain the term and ``n(e, t)`` contain both, at any distance. The fraction revealed is
the term's *disclosure*.

Counts cover all documents. Only hashes and counts are shuffled, after pre-aggregation within each task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import document_key, unique_column_name, with_struct_fields
from meterhouse.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    find_identifiers,
    normalize_identifier,
)
from meterhouse.llm.tasks import make_arrow_udf, map_batches, run_offsets, slices
from meterhouse.llm.words import Words
from meterhouse.operators.relational import join_totals, broadcast_if_small, join_lookup
from meterhouse.storage import materialize, materialize_with_metric, release

TERM = "term"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds that determine when a term discloses an entity.

    The term must reveal at least the fraction ``threshold`` of the entity's information, and co-occur with it in at
    least ``min_texts`` distinct texts, since one text and its duplicates can't distinguish association from chance.
    Such a term is generalised to its first ``stem_length`` characters, or removed if that stem also meets the threshold.
    """

    threshold: float = 0.9
    min_texts: int = 2
    stem_length: int = 3


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add the ``spans`` of personal data in each row's full ``text``, and the redacted text as ``sanitised``.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. Identifiers are listed first, in
    :func:`find_identifiers` order, and are replaced with placeholders such as ``[EMAIL]``; overlapping identifiers
    share one. They are followed by spans of kind ``term`` for words anywhere in the text that disclose one of its own
    identifiers, which are replaced with ``ste*`` or ``[TERM]``. Text without identifiers is unchanged, and null text
    stays null and has no spans. Every row is returned, and counts as a document.
    """
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "key")
    terms_col = unique_column_name(docs, "terms")
    revealing, n_terms = _revealing_terms(docs, config)
    joined = docs.join(
        broadcast_if_small(revealing.toDF(key_col, terms_col), n_terms),
        document_key() == F.col(key_col),
        "left",
    )
    return_type = "struct<spans: array<struct<kind: string, start: int, end: int>>, sanitised: string>"
    redact_udf = make_arrow_udf(
        spark, partial(_redact_texts, stem_length=config.stem_length), return_type
    )
    return with_struct_fields(joined, redact_udf("text", terms_col)).drop(
        key_col, terms_col
    )


def _revealing_terms(
    docs: DataFrame, config: DisclosureConfig
) -> tuple[DataFrame, int]:
    """Return the word and stem hashes that disclose the entities of each document ``key``, and their total count."""
    n_docs = docs.count()
    doc_entities = _recurring_entities(docs, config)

    def discloses(joint_freq_col: str, entity_freq_col: str) -> Column:
        information = F.log(n_docs / F.col(entity_freq_col))
        pmi = information + F.log(F.col(joint_freq_col) / F.col("with_term"))
        return (pmi > 0) & (pmi >= config.threshold * information)

    max_entity_freqs = doc_entities.groupBy("key").agg(
        F.max("with_entity").alias("widest")
    )
    max_entity_freqs, n_keys = materialize_with_metric(max_entity_freqs, F.count("*"))
    terms_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_term_hashes, stem_length=config.stem_length),
        "array<bigint>",
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        broadcast_if_small(max_entity_freqs, n_keys), "key"
    )
    doc_terms = texts.select(
        "key", "widest", F.explode(terms_udf("text")).alias("term")
    )
    # Disclosure is highest when a term occurs in all of an entity's documents, so prune terms that are too frequent to
    # qualify even then. A term too frequent for a text's most frequent entity is also too frequent for its other entities.
    rare_terms = materialize(
        join_totals(doc_terms, _term_document_frequencies(docs, config), "term").where(
            discloses("widest", "widest")
        )
    )
    cooccurrences = rare_terms.join(doc_entities, "key").where(
        discloses("with_entity", "with_entity")
    )
    pair_counts = cooccurrences.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(
        F.count("*").alias("together"), F.count_distinct("key.text_hash").alias("texts")
    )
    revealing_pairs = pair_counts.where(
        (F.col("texts") >= config.min_texts) & discloses("together", "with_entity")
    )
    per_document = join_lookup(
        cooccurrences, revealing_pairs.select("entity", "term"), ["entity", "term"]
    ).groupBy("key")
    revealing = materialize_with_metric(
        per_document.agg(F.collect_set("term").alias("terms")), F.sum(F.size("terms"))
    )
    release(doc_entities, max_entity_freqs, rare_terms)
    return revealing


def _recurring_entities(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return distinct (``key``, ``entity``, document frequency) rows for entities in at least ``min_texts`` distinct texts."""
    entities_udf = make_arrow_udf(docs.sparkSession, _entity_hashes, "array<bigint>")
    mentions = materialize(
        docs.select(
            document_key().alias("key"), F.explode(entities_udf("text")).alias("entity")
        )
    )
    totals = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.count_distinct("key.text_hash").alias("texts"),
    )
    recurring = totals.where(F.col("texts") >= config.min_texts).drop("texts")
    doc_entities = materialize(join_totals(mentions, recurring, "entity").distinct())
    release(mentions)
    return doc_entities


def _term_document_frequencies(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return the document frequency of each ``term`` that occurs often enough to disclose an entity."""
    count_terms = partial(_count_terms, stem_length=config.stem_length)
    per_batch = map_batches(docs.select("text"), count_terms, "term bigint, n bigint")
    totals = per_batch.groupBy("term").agg(F.sum("n").alias("with_term"))
    return totals.where(F.col("with_term") >= config.min_texts)


def _find_identifiers_by_row(texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
    """Map row index to ``(text, spans)`` for each text that contains identifiers."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    candidates = zip(rows.to_pylist(), texts.take(rows).to_pylist())
    return {
        row: (text, spans)
        for row, text in candidates
        if (spans := find_identifiers(text))
    }


def _word_indices_outside_spans(
    words: Words, text_index: int, spans: list[Span]
) -> np.ndarray:
    """Return the indices of the words in one text that don't overlap any of its spans."""
    indices = np.arange(words.offsets[text_index], words.offsets[text_index + 1])
    starts = words.start[indices]
    ends = words.end[indices]
    is_outside = np.ones(len(indices), bool)
    for _, start, end in spans:
        is_outside[
            ends.searchsorted(start, side="right") : starts.searchsorted(end)
        ] = False
    return indices[is_outside]


def _entity_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return the hashes of each text's distinct entities."""
    entities = [np.empty(0, np.int64)] * len(texts)
    for row, (text, spans) in _find_identifiers_by_row(texts).items():
        hashes = [
            xxhash.xxh3_64_intdigest(
                normalize_identifier(kind, text[start:end]).encode()
            )
            for kind, start, end in spans
        ]
        entities[row] = np.unique(np.array(hashes, np.uint64)).view(np.int64)
    return entities


def _term_hashes(texts: pa.Array, stem_length: int) -> list[np.ndarray]:
    """For each text with identifiers, return the distinct hashes of the words and stems outside the identifier spans."""
    identifiers_by_row = _find_identifiers_by_row(texts)
    terms = [np.empty(0, np.int64)] * len(texts)
    words = Words([text for text, _ in identifiers_by_row.values()])
    hashes = np.stack([words.hashes, words.stem_hashes(stem_length)], axis=1).view(
        np.int64
    )
    for text_index, (row, (_, spans)) in enumerate(identifiers_by_row.items()):
        terms[row] = np.unique(
            hashes[_word_indices_outside_spans(words, text_index, spans)]
        )
    return terms


def _count_terms(
    batches: Iterable[pa.RecordBatch], stem_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the per-batch document frequency of each word and stem."""
    for batch in batches:
        partial_counts = []
        for chunk in slices(batch["text"]):
            words = Words(batch["text"][chunk].to_pylist())
            for hashes in (
                (words.hashes, words.stem_hashes(stem_length))
                if len(words.hashes)
                else ()
            ):
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                doc_term_keys = np.sort(words.text << 32 | encoded.indices.to_numpy())
                doc_freqs = np.bincount(
                    doc_term_keys[run_offsets(doc_term_keys)[:-1]] & 0xFFFFFFFF
                )
                partial_counts.append(
                    pa.table({"term": encoded.dictionary, "n": doc_freqs})
                )
        if partial_counts:
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("term", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from totals.select(["term", "n_sum"]).rename_columns(
                ["term", "n"]
            ).to_batches()


def _redact_texts(
    texts: pa.Array, revealing: pa.Array, stem_length: int
) -> list[tuple[list[Span], str | None]]:
    results = [([], text) for text in texts.to_pylist()]
    for row, (text, spans) in _find_identifiers_by_row(texts).items():
        identifier_edits = [
            (start, end, f"[{kind.upper()}]") for kind, start, end in spans
        ]
        term_edits = (
            list(_term_replacements(text, spans, revealing_hashes, stem_length))
            if (revealing_hashes := revealing[row].as_py())
            else []
        )
        results[row] = spans + [
            (TERM, start, end) for start, end, _ in term_edits
        ], _replace(text, identifier_edits + term_edits)
    return results


def _term_replacements(
    text: str, spans: list[Span], revealing_hashes: list[int], stem_length: int
) -> Iterator[tuple[int, int, str]]:
    words = Words([text])
    indices = _word_indices_outside_spans(words, 0, spans)
    is_revealing_stem = np.isin(
        words.stem_hashes(stem_length).view(np.int64), revealing_hashes
    )
    for index in indices[
        np.isin(words.hashes[indices].view(np.int64), revealing_hashes)
    ]:
        start = int(words.start[index])
        end = int(words.end[index])
        is_removed = is_revealing_stem[index] or end - start <= stem_length
        yield start, end, (
            f"[{TERM.upper()}]"
            if is_removed
            else f"{text[start : start + stem_length]}*"
        )


def _replace(text: str, edits: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
