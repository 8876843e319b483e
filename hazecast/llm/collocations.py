"""Collocation mining: find phrases whose parts occur together far more often than separately.

A phrase with count ``a`` is split in two at every word boundary. If the parts have counts ``l`` and
``r``, the split scores ``a * a / (l * r)``, their symmetric conditional probability. A phrase's
score is the minimum over its splits. All counts come from the compacted de Bruijn graph.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace
from hazecast.llm.ranking import top_n_per_group
from hazecast.llm.word_graph import CompactGraph, compact, count_phrases
from hazecast.runtime import materialize

# Fixed-point scale for scores. A phrase whose parts only occur together gets this maximum score.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Selects the ``top`` phrases of ``min_words`` to ``max_words`` words that occur at least
    ``min_count`` times. A phrase is dropped as subsumed if a longer qualifying phrase accounts for
    at least ``fragment_percent`` of its count.
    """

    min_words: int = 2
    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        sizes_valid = (
            2 <= self.min_words <= self.max_words and min(self.min_count, self.top) >= 1
        )
        if not (sizes_valid and 0 <= self.fragment_percent <= 100):
            raise ValueError(f"Invalid settings: {self}")


def mine_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    scope: Column | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the top-scoring phrases per ``scope`` (e.g. language), counting each scope separately.

    The output has ``scope``, ``rank``, ``phrase``, ``count``, the ``left_count`` and
    ``right_count`` of the lowest-scoring split, the scope's ``total_words``, and ``score`` in
    integer millionths. If splits tie, the first is used. Phrases with equal scores are ranked by
    descending count, then by phrase in byte order.

    ASCII letters are lowercased. Phrases can span spaces and tabs, but not punctuation or line
    breaks. Null and empty texts contribute no words, long texts are not truncated, and duplicate
    rows are all counted. A null scope becomes the empty string. Empty input returns no rows, and
    other columns are ignored.
    """
    scope = F.coalesce(F.lit(scope).cast("string"), F.lit(""))
    phrase_counts = count_phrases(
        documents, F.col(text_col), scope, config.max_words, config.min_count
    )
    with ScratchSpace() as scratch:
        graph = compact(
            scratch.table(phrase_counts, "phrases"), config.max_words, scratch
        )
        scored = _find_weakest_splits(
            _drop_subsumed_phrases(_get_candidate_phrases(graph, config), config), graph
        )
        order_by = [F.desc("score"), F.desc("count"), F.asc("phrase")]
        totals = graph.shorter.where("length = 0").selectExpr(
            "scope", "count AS total_words"
        )
        top_phrases = top_n_per_group(scored, "scope", order_by, config.top).join(
            totals, "scope"
        )
        count_cols = "count", "left_count", "right_count", "total_words"
        return materialize(
            top_phrases.select("scope", "rank", "phrase", *count_cols, "score"),
            "collocations",
        )


def split_score(count: str, left: str, right: str) -> Column:
    """Compute ``SCORE_SCALE * count * count / (left * right)``, rounded down. Exact up to 1e15."""
    count, left, right = (
        f"CAST({name} AS decimal(19, 0))" for name in (count, left, right)
    )
    return F.expr(f"({SCORE_SCALE} * {count} * {count}) div ({left} * {right})")


def _runs(length: int) -> str:
    """Build a SQL expression for all n-grams of ``length`` words in the ``words`` array column."""
    ngrams = (
        f"transform(words, (word, n) -> array_join(slice(words, n + 1, {length}), ' '))"
    )
    return f"slice({ngrams}, 1, greatest(size(words) - {length - 1}, 0))"


def _get_candidate_phrases(graph: CompactGraph, config: CollocationConfig) -> DataFrame:
    """Return path edges and shorter phrases, omitting internal nodes as edges subsume them."""
    edges = graph.paths.withColumn("words", F.split("phrase", " ")).selectExpr(
        "scope", f"explode_outer({_runs(config.max_words)}) AS phrase", "count"
    )
    shorter_phrases = graph.shorter.where(F.col("length") >= config.min_words).drop(
        "length"
    )
    return edges.unionByName(shorter_phrases)


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop phrases whose most frequent superphrase has at least ``fragment_percent`` of their count."""
    ngram_exprs = ", ".join(map(_runs, range(config.min_words, config.max_words + 1)))
    subphrases = candidates.withColumn("words", F.split("phrase", " ")).selectExpr(
        "scope",
        "count",
        "phrase AS claimant",
        f"explode_outer(concat({ngram_exprs})) AS phrase",
    )
    counts = subphrases.groupBy("scope", "phrase").agg(
        F.expr("max(if(claimant = phrase, count, NULL)) AS count"),
        F.expr("max(if(claimant = phrase, -1, count)) AS longer"),
    )
    return counts.where(f"100 * longer < {config.fragment_percent} * count").drop(
        "longer"
    )


def _find_weakest_splits(candidates: DataFrame, graph: CompactGraph) -> DataFrame:
    splits = candidates.withColumn("length", F.size(F.split("phrase", " "))).withColumn(
        "cut", F.expr("explode_outer(sequence(1, length - 1))")
    )
    for count_col, index_expr in (
        ("left_count", "cut"),
        ("right_count", "cut - length"),
    ):
        counts = graph.shorter.selectExpr(
            "scope", "phrase AS part", f"count AS {count_col}"
        )
        parts = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        # An unmatched part is an internal node, which has the same count as its path.
        splits = parts.join(counts, ["scope", "part"], "left")
        splits = splits.withColumn(count_col, F.coalesce(count_col, "count"))
    score = split_score("count", "left_count", "right_count").alias("score")
    weakest = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    phrases = splits.groupBy("scope", "phrase", "count").agg(weakest)
    return phrases.select("scope", "phrase", "count", "weakest.*").drop("cut")
