"""Deduplicate repeated runs of lines by winnowing, using only DataFrame operations.

A window is the shortest run starting at a given line that meets the length threshold. Its minimum
line hash is a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Every repeated run
starts with a complete window, so all its occurrences have a fingerprint on the same line. Searching
only around duplicate fingerprints therefore finds every repeat. Lines are compared by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace, skew_join_aggregate, temp_column_name
from hazecast.runtime import materialize

# Rows with the same id and text hash are treated as one document.
_DOCUMENT_KEY = ("id", "text_hash")


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "removed_lines",
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines``, and store their count in ``count_col``.

    All rows and other columns are preserved, but an existing ``count_col`` is overwritten. Texts
    with no repeated lines are unchanged, null texts stay null, and a text with every line removed
    becomes empty. Duplicate rows (same id and text) all get the same result. Long texts are searched
    in full, and empty input produces an empty result.
    """
    temp_cols = [temp_column_name(name) for name in (*_DOCUMENT_KEY, "lines")]
    repeated = find_repeated_lines(
        documents, min_lines, min_words, id_col, text_col
    ).toDF(*temp_cols)
    (doc_id, text_hash, lines), text = map(F.col, temp_cols), F.col(text_col)
    join_condition = F.col(id_col).eqNullSafe(doc_id) & (F.xxhash64(text) == text_hash)
    output_cols = {
        text_col: F.when(lines.isNull(), text).otherwise(_remove_lines(text, lines)),
        count_col: F.coalesce(F.array_size(lines), F.lit(0)),
    }
    # Never broadcast the line lists: they grow with the corpus and compress so well that file sizes
    # underestimate them. A shuffle hash join also avoids sorting the texts.
    joined = documents.join(repeated.hint("shuffle_hash"), join_condition, "left")
    return joined.withColumns(output_cols).drop(*temp_cols)


def find_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the lines that belong to a run with an earlier occurrence.

    Returns ``id``, ``text_hash`` and ``lines`` (zero-based line numbers) for each affected document.
    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, so a single long
    paragraph qualifies but a heading does not. Occurrences are ordered by document id (nulls first),
    then by text hash for different texts with the same id, then by starting line. Matching ignores
    blank lines and each line's leading and trailing whitespace.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("A run needs at least one line and one word.")
    if min_lines == 1:
        # The same runs qualify, and two-line runs also cover the blank lines between their lines.
        min_lines, min_words = 2, 1
    with ScratchSpace() as scratch:
        lines = _hash_lines(documents, min_words, id_col, text_col)
        fingerprints = scratch.table(
            _winnow(lines, min_lines, min_words), "fingerprints"
        )
        duplicate_hashes = fingerprints.groupBy("hash").count().where("count > 1")
        matches = skew_join_aggregate(
            fingerprints, duplicate_hashes, "hash", "left_semi"
        )
        runs = scratch.table(_extend_matches(matches, min_lines, min_words), "runs")
        # Join each occurrence only with the earliest one to avoid a pairwise blowup on hot runs.
        position = F.struct(*_DOCUMENT_KEY, "first")
        run_stats = runs.groupBy("run").agg(
            F.min(position).alias("earliest"), F.count("*").alias("n")
        )
        duplicates = skew_join_aggregate(runs, run_stats.where("n > 1"), "run").where(
            position > F.col("earliest")
        )
        lines_to_remove = duplicates.select(
            *_DOCUMENT_KEY, F.explode(F.sequence("first", "last")).alias("line")
        )
        line_numbers = F.array_sort(F.collect_set("line")).alias("lines")
        return materialize(
            lines_to_remove.groupBy(*_DOCUMENT_KEY).agg(line_numbers), "repeated-lines"
        )


def _hash_lines(
    documents: DataFrame, min_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the hash and word count (capped at ``min_words``) of each non-blank line."""
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"),
    )
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    content = F.btrim("content", F.lit(" \t\v\f\r"))
    word_count = F.size(F.split(content, r"\s+", min_words))
    hashed = lines.where(content != "").select(
        *_DOCUMENT_KEY,
        "line",
        F.xxhash64(content).alias("hash"),
        word_count.alias("words"),
    )
    return hashed.distinct()


def _winnow(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Select the minimum-hash line of each window, with its surrounding lines in ``around``."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("line")
    entry = F.struct("hash", "line", "words")
    context = [
        F.lead(entry, offset).over(doc_window)
        for offset in range(1 - min_lines, min_lines)
    ]
    lookahead = [F.col("around")[min_lines - 1 + offset] for offset in range(min_lines)]

    window_lines, word_count = [], F.lit(0)
    for line in lookahead:
        window_lines.append(F.when(word_count < min_words, line))
        word_count += F.coalesce(line["words"], F.lit(0))
    is_complete = lookahead[-1].isNotNull() | (word_count >= min_words)
    minimum = F.when(is_complete, F.array_min(F.array(*window_lines))["line"])

    minima = F.array(
        *(F.lag("minimum", offset).over(doc_window) for offset in range(min_lines))
    )
    return (
        lines.withColumn("around", F.array(*context))
        .withColumn("minimum", minimum)
        .withColumn("selected", F.array_contains(minima, F.col("line")))
        .where("selected")
        .select(*_DOCUMENT_KEY, "hash", "around")
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Expand each match to every qualifying run of up to ``min_lines`` lines that contains it.

    A longer repeat is the union of such runs, since its fingerprints are at most one window apart.
    """
    extents = [
        F.slice("around", min_lines - before, before + 1 + after)
        for before in range(min_lines)
        for after in range(min_lines - before)
    ]
    extent = F.col("extent")
    first, last = (F.element_at(extent, index)["line"] for index in (1, -1))
    word_count = F.aggregate(extent["words"], F.lit(0), lambda acc, count: acc + count)
    return (
        matches.select(*_DOCUMENT_KEY, F.explode(F.array(*extents)).alias("extent"))
        .where(first.isNotNull() & last.isNotNull())
        .where((F.size(extent) == min_lines) | (word_count >= min_words))
        .select(
            *_DOCUMENT_KEY,
            first.alias("first"),
            last.alias("last"),
            F.xxhash64(extent["hash"]).alias("run"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(indices_to_keep, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once, not once per retained line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
