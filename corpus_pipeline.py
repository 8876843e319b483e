"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.

The logic depends only on ``doc_id`` and ``text``. Other columns pass through unchanged, including
nulls and regardless of name, except that ``n_chars`` is recomputed when the text changes. Texts are
never truncated, ties are broken by the smallest id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm import queries
from hazecast.llm.frames import ScratchSpace, temp_column_name
from hazecast.llm.jaccard import JaccardConfig, jaccard_groups
from hazecast.llm.line_dedup import remove_repeated_runs
from hazecast.llm.packing import pack_pieces
from hazecast.llm.surrogates import replace_entities
from hazecast.llm.toxicity import fit_toxicity, toxicity_score
from hazecast.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags.

    Null and empty texts are kept. If no document is labeled, nothing is dropped. Duplicate rows
    are either all kept or all dropped.
    """
    model = fit_toxicity(docs, queries.read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < queries.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Texts that were already null or blank are kept. Duplicate rows count as one document.
    """
    removed_count_col = temp_column_name("removed")
    deduplicated_df = remove_repeated_runs(docs, count_col=removed_count_col)
    became_blank = (F.col(removed_count_col) > 0) & ~F.col("text").rlike(r"\S")
    return _update_char_count(
        deduplicated_df.where(~became_blank).drop(removed_count_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters are connected components at a Jaccard similarity threshold of 0.8 on 5-word shingles.
    One row is kept per id. Rows with a null id or no words are never treated as near-duplicates.
    """
    clusters_df = jaccard_groups(docs, JaccardConfig(shingle_words=5, percent=80))
    canonical_df = docs.join(
        clusters_df.where("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    rank_col = temp_column_name("rank")
    id_window = Window.partitionBy("doc_id").orderBy("text")
    deduplicated_df = canonical_df.withColumn(
        rank_col, F.row_number().over(id_window)
    ).where(F.col(rank_col) == 1)
    return docs.where("doc_id IS NULL").unionByName(deduplicated_df.drop(rank_col))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with keyed surrogate values. No rows are dropped."""
    spans_col = temp_column_name("spans")
    pseudonymized_df = replace_entities(
        docs, queries.get_surrogate_key(docs), entities_col=spans_col
    )
    return _update_char_count(pseudonymized_df.drop(spans_col))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and assign each a ``sequence_id`` and ``offset``.

    A null or empty text yields one piece containing the end-of-text token; a long text yields
    several pieces. Rows with a null id and duplicate rows are packed like any other row. The id is
    the only input column retained.
    """
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is written to shared storage and released once the next is written.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in filter_stages:
            with scratch.pop_all():
                docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
