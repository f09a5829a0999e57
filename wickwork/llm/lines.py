"""Deduplication of repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Uses only Spark SQL functions. Matches are never stored as pairs of positions, since a common passage would
produce billions. Instead, a match is the set of all positions with the same content, and extending it
partitions that set by the neighbouring lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.tables import (
    Materializer,
    skew_join,
    with_surrogate_key,
    save,
    unpack_rows,
    join_document_results,
    workspace,
)
from wickwork.operators.frames import evaluate_once, alias_columns

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines that also start at an earlier position in the corpus.

    A run qualifies once it reaches ``min_lines`` lines or ``min_chars`` characters, so a short repeated
    heading is kept but a copied paragraph is removed. Positions are ordered by ``doc_id``, then by line, and
    matched against the original input. Lines are trimmed before comparison. Blank lines neither count
    towards a run nor break it, and are only removed from inside one. Added columns:

    - ``n_lines`` and ``n_removed_lines``;
    - ``runs``, the removed line ranges, zero-based with an exclusive ``end``;
    - ``clean_text``, the remaining lines.

    Returns one row per input row. A null text stays null and has no lines; an empty one has one blank
    line. Cost is linear in text length. Null ids sort last and equal ids are ordered by text, so exactly
    one of a set of duplicate rows counts as the first occurrence.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    rows = with_surrogate_key(documents)
    with workspace(documents.sparkSession) as materialize:
        fingerprints = materialize(
            _compute_fingerprints(rows.select("key", "row.text"), min_lines, min_chars)
        )
        duplicate_counts = materialize(
            fingerprints.groupBy("fingerprint").count().filter("count > 1")
        )
        matches = skew_join(
            fingerprints, duplicate_counts, ["fingerprint"], "count", ["key", "around"]
        )
        duplicate_lines = save(
            _find_duplicate_lines(
                materialize(_extend_matches(matches, min_lines, min_chars)), materialize
            )
        )

    removed_indices = F.coalesce("doomed", F.array().cast("array<int>"))
    with_lines = evaluate_once(
        join_document_results(rows, duplicate_lines),
        lines=F.split("row.text", "\n"),
        gone=removed_indices,
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda _, line_number: line_number), "gone"
    )
    run_starts = F.filter(
        "gone", lambda line_number, i: ~F.get("gone", i - 1).eqNullSafe(line_number - 1)
    )
    run_ends = F.filter(
        "gone", lambda line_number, i: ~F.get("gone", i + 1).eqNullSafe(line_number + 1)
    )
    retained_text = F.array_join(
        F.transform(retained_indices, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    return unpack_rows(
        with_lines,
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_removed_lines=F.size("gone").cast("long"),
        runs=F.zip_with(
            run_starts,
            run_ends,
            lambda start, last: F.struct(*alias_columns(start=start, end=last + 1)),
        ),
        clean_text=F.when(F.size("gone") > 0, retained_text).otherwise(
            F.col("row.text")
        ),
    )


def _compute_fingerprints(
    texts: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the minimum line hash of each window long enough to be a run, with context lines in ``around``.

    Identical windows have the same minimum, so repeated runs are guaranteed to share a fingerprint.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = alias_columns(hash=F.xxhash64(line), check=F.xxhash64(F.lit(1), line))
        return F.struct(
            *hashes, *alias_columns(number=line_number, chars=F.length(line))
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )

    def find_window_minima(_: Column, start: Column) -> Column:
        def find_min_position(size: Column) -> Column:
            window = F.slice("lines", start + 1, size)
            position = (
                start
                + F.array_position(window["hash"], F.array_min(window["hash"])).cast(
                    "int"
                )
                - 1
            )
            return F.when(_meets_min_run_length(window, min_lines, min_chars), position)

        return F.transform(F.sequence(F.lit(1), F.lit(min_lines)), find_min_position)

    def build_fingerprint_struct(position: Column) -> Column:
        n_preceding = F.least(position, F.lit(min_lines - 1))
        context_lines = F.slice(
            "lines", position - n_preceding + 1, n_preceding + min_lines
        )
        context = F.transform(context_lines, lambda line: line.dropFields("hash"))
        return F.struct(
            *alias_columns(
                fingerprint=F.get("lines", position)["hash"],
                before=n_preceding,
                around=context,
            )
        )

    positions = F.array_compact(
        F.array_distinct(F.flatten(F.transform("lines", find_window_minima)))
    )
    return evaluate_once(texts, lines=lines).select(
        "key", F.inline(F.transform(positions, build_fingerprint_struct))
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Extend each match backwards and forwards into runs. Longer runs are covered by overlapping ones."""
    max_lookahead = (
        F.least(F.size("around") - F.col("before"), min_lines - F.col("back")) - 1
    )
    extended = (
        matches.withColumn("back", F.explode(F.sequence(F.lit(0), "before")))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), max_lookahead)))
        .withColumn("run", F.expr("slice(around, before - back + 1, back + 1 + ahead)"))
    )
    line_numbers = F.col("run.number")
    return extended.filter(
        _meets_min_run_length(F.col("run"), min_lines, min_chars)
    ).select(
        "fingerprint",
        "key",
        *alias_columns(
            content=F.xxhash64("back", "run.check"),
            first=F.array_min(line_numbers),
            last=F.array_max(line_numbers),
        ),
    )


def _find_duplicate_lines(runs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(key, doomed)``, the sorted line numbers of runs that duplicate an earlier run."""
    join_keys = ["fingerprint", "content"]
    position = F.col("key").cast("decimal(20)") * 2**31 + F.col("first")
    first_occurrences = (
        runs.groupBy(*join_keys)
        .agg(*alias_columns(earliest=F.min(position), count=F.count("*")))
        .filter("count > 1")
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first", "last")))
    )
    duplicate_runs = skew_join(
        runs, materialize(first_occurrences), join_keys, "count", ["key", "first"]
    ).filter(position > F.col("earliest"))
    return duplicate_runs.groupBy("key").agg(F.sort_array(line_numbers).alias("doomed"))


def _meets_min_run_length(lines: Column, min_lines: int, min_chars: int) -> Column:
    n_chars = F.aggregate(lines, F.lit(0), lambda total, line: total + line["chars"])
    return (F.size(lines) >= min_lines) | (n_chars >= min_chars)
