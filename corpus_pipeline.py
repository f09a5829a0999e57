"""Build a training mix from raw documents: filter, deduplicate, decontaminate, and sample by source weight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables, and processes
the full output of the previous stage. All but the last preserve the schema of ``docs``, passing extra columns
through unchanged and updating ``n_chars`` when the text changes. Rows with null or duplicate ids are treated as
separate documents, a null language or source forms its own group, texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.decontamination import find_contamination
from wickwork.llm.lines import remove_repeated_lines
from wickwork.llm.mixing import mix_sources, assign_cyclic_weights
from wickwork.llm.near_duplicates import find_near_duplicates
from wickwork.llm.quality import judge_quality
from wickwork.llm.queries import SOURCE_WEIGHTS, read_table
from wickwork.llm.tables import save, workspace
from wickwork.llm.words import WORD_PATTERN
from wickwork.runtime import scratch_scope, create_intermediate_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return _restore_columns(judge_quality(_pack_columns(docs)).filter("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left with no words.

    Documents with null or empty text have no lines to remove and are kept.
    """
    deduped_df = remove_repeated_lines(_pack_columns(docs))
    return _restore_with_clean_text(
        deduped_df.filter(
            (F.col("n_removed_lines") == 0) | F.col("clean_text").rlike(WORD_PATTERN)
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all documents with no words."""
    clusters_df = find_near_duplicates(_pack_columns(docs), count_links=False)
    return _restore_columns(clusters_df.filter("is_representative"), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark phrases from the rest. Null texts are kept."""
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_with_clean_text(flagged_df.filter("not contaminated"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled copy of a document, numbered from 1 in ``epoch``.

    Any existing ``epoch`` column is overwritten. Documents with no words are never sampled.
    """
    sampled_df = mix_sources(
        _pack_columns(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).filter("copies > 0")
    exploded_df = sampled_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return _restore_columns(exploded_df, docs, epoch=F.col("epoch"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, writing each result to the shared scratch folder.

    A stage's intermediate tables are deleted as soon as its output is written. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_intermediate_folder(spark)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in upstream_stages:
            with scratch_scope():
                docs = materialize(stage(spark, docs, sf_dir))
        with scratch_scope():
            return save(final_stage(spark, docs, sf_dir), output_dir.path)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all non-text columns into a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.struct("*").dropFields("text").alias("others"),
    )


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, replacing or adding those in ``overrides``."""
    columns = {name.lower(): F.col("others")[name].alias(name) for name in docs.columns}
    overrides = {
        name: column.alias(name)
        for name, column in {"text": F.col("text"), **overrides}.items()
    }
    return packed_df.select(*(columns | overrides).values())


def _restore_with_clean_text(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    clean_text = F.col("clean_text")
    n_chars = F.when(clean_text != F.col("text"), F.length(clean_text)).otherwise(
        F.col("others.n_chars")
    )
    return _restore_columns(packed_df, docs, text=clean_text, n_chars=n_chars)
