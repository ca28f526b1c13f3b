"""Corpus jobs that run the operators with production settings over a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.identifiers import IDENTIFIER_KINDS
from meterhouse.llm.languages import identify_languages, train_languages
from meterhouse.llm.leaks import find_leaks
from meterhouse.llm.near_copies import cluster_near_duplicates
from meterhouse.llm.pieces import encode_pieces
from meterhouse.llm.privacy import sanitise
from meterhouse.llm.quality import evaluate_quality, learn_quality_rules
from meterhouse.llm.sharding import HashRing, assign_shards
from meterhouse.llm.token_counts import count_tokens
from meterhouse.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from meterhouse.sources.tables import get_table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
FOLDS = 5


def read_corpus_table(
    spark: SparkSession, directory: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(get_table_path(directory, table_name))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute document statistics and apply the fixed quality checks and the rules learned from ``labels``."""
    docs = read_corpus_table(spark, source, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, source, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def page_verdicts(
    spark: SparkSession, source: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the rule for its own URL, falling back to a rule for one of its aliases.

    Aliases come from the pages' HTML and from a crawler's ``redirects``, which has ``url`` and ``target`` columns.
    """
    verdicts = filter_urls(
        read_corpus_table(spark, source, "pages"), URL_RULES, redirects
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Row counts differ by at most one between shards."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, HashRing(shards)).select(
        *docs.columns, balance_strategy, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: identifier counts by kind, and the spans that contain or disclose identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_pieces(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they decode back to the original text."""
    encoded = encode_pieces(read_corpus_table(spark, source, "documents"), model)
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(
        read_corpus_table(spark, source, "documents")
    ).select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag and locate ``benchmark`` contamination in each document, allowing edits to 20% of an item's words."""
    with_leaks = find_leaks(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )
    leak_count = F.size("leaks").cast("long")
    return with_leaks.select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_items"),
        F.to_json("leaks").alias("leaks"),
    )


def document_token_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    token_counts = count_tokens(
        read_corpus_table(spark, source, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_corpus_table(spark, source, "documents").withColumn(
        "held_out", fold == 0
    )
    model = train_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits"
    )
