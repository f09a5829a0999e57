"""Predefined corpus queries. Each takes a session and a folder with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Every query returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.decontamination import find_contamination
from wickwork.llm.html_text import extract_text
from wickwork.llm.language_id import LanguageModel, identify_languages
from wickwork.llm.lines import remove_repeated_lines
from wickwork.llm.mixing import mix_sources, assign_cyclic_weights
from wickwork.llm.near_duplicates import find_near_duplicates
from wickwork.llm.quality import judge_quality
from wickwork.llm.secret_scan import SECRET_PATTERNS, RANDOM_SECRET_KIND, scan_secrets
from wickwork.llm.substrings import remove_repeated_passages
from wickwork.llm.url_filter import filter_urls
from wickwork.operators.frames import alias_columns
from wickwork.sources.folders import STRICT_READ_OPTIONS

# Assigned round-robin to the sources in sorted order.
SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, using each at most twice."""
    documents = read_table(spark, folder, "documents")
    mixed = mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at 75% Jaccard similarity over 5-word shingles."""
    clusters = find_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256),
            spans=format_spans(F.col("secrets")),
            n_random=F.size(filter_by_kind(RANDOM_SECRET_KIND)).cast("long"),
        ),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        "runs",
        F.col("clean_text").alias("text"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, and the matching rule."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return filter_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the list of matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_columns = alias_columns(
        n_items=F.size("items").cast("long"),
        items_sha256=F.sha2(F.array_join("items", ","), 256),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("clean_text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "title", "text"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.filter(fold != 2))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the filters for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = judge_quality(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )
