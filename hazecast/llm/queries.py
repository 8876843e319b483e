"""Named queries that each run a corpus operator over a full table in ``data_dir``."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import packing, sharding
from hazecast.llm.byte_bpe import ByteBpeTokenizer
from hazecast.llm.collocations import CollocationConfig, mine_collocations
from hazecast.llm.frames import configure_arrow_batch_size
from hazecast.llm.importance import ResamplingConfig, HashedNgrams, resample
from hazecast.llm.jaccard import JaccardConfig, jaccard_groups
from hazecast.llm.line_dedup import remove_repeated_runs
from hazecast.llm.main_text import extract_main_text
from hazecast.llm.piece_lattice import Vocabulary
from hazecast.llm.piece_sampling import sample_segmentations
from hazecast.llm.projection_forest import ForestConfig, cluster_by_cosine
from hazecast.llm.quality import fit_quality_classifier, quality_score
from hazecast.llm.surrogates import replace_entities
from hazecast.llm.toxicity import fit_toxicity, toxicity_score
from hazecast.runtime import materialize, create_scratch_dir

NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Config for the PII surrogate key. Spark redacts configs with "secret" in the name from its logs.
SURROGATE_KEY_SETTING = "spark.hazecast.surrogates.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and set the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_key(documents: DataFrame) -> str:
    """Return the configured PII surrogate key, or warn and fall back to a digest of the corpus.

    Reproducing the digest requires having all the original texts or guessing all their PII at once.
    """
    if key := documents.sparkSession.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    message = f"{SURROGATE_KEY_SETTING} is not set, so the key follows from the corpus."
    warnings.warn(message, stacklevel=2)
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(28, 0)"))
        for seed in range(2)
    )
    return " ".join(map(str, documents.agg(*hash_sums).first()))


def document_shards(
    spark: SparkSession, data_dir: str, map_path: str | None = None
) -> DataFrame:
    """Assign each document a ``shard`` (40, balanced by bytes) and a position in it (``slot``).

    Identical texts are colocated unless their total size exceeds one shard. Null text has the size
    and checksum of an empty string. The shard map is published under ``map_path``; if one already
    exists there, it is rebalanced.
    """
    documents = read_corpus_table(spark, data_dir)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    records = sharding.with_size_and_hash(documents).select(
        "doc_id", "size", "text_hash", checksum
    )
    records = materialize(records, "records")
    store = sharding.ShardMapStore(
        spark, map_path or create_scratch_dir(spark, "shard-map")
    )
    if current_map := store.load():
        version = store.publish(
            sharding.rebalance(records, current_map, NUM_SHARDS, spread_oversized=True)
        )
    else:
        version = store.publish(
            sharding.plan_shards(records, NUM_SHARDS, spread_oversized=True)
        )
    return sharding.with_shard_position(
        sharding.assign_shards(records, store.load(version))
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, returning the text and the surrogate spans."""
    documents = read_corpus_table(spark, data_dir)
    pseudonymized_df = replace_entities(documents, get_surrogate_key(documents))
    return pseudonymized_df.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fold (1 of 5) from training."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _fold(5) == 0
    model = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_predictions(
        documents, held_out, quality_score(F.col("text"), model), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fold (1 of 3) from training."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _fold(3) == 1
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_predictions(
        documents, held_out, toxicity_score(F.col("text"), model), TOXICITY_THRESHOLD
    )


def document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE, in chunks that each fit a training sequence."""
    tokenizer = ByteBpeTokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.tokenize_and_chunk(
        documents, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    chunks = document_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    checksummed_df = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_groups(read_corpus_table(spark, data_dir), JaccardConfig(4, 85))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines (3 lines or 50+ words), keeping the first occurrence."""
    deduped_df = remove_repeated_runs(read_corpus_table(spark, data_dir))
    return deduped_df.select("doc_id", "text", "removed_lines")


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with a 0-based ``rank``."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    samples = sample_segmentations(F.col("text"), F.col("doc_id"), vocabulary)
    ranked_samples = F.posexplode_outer(samples).alias("rank", "sample")
    documents = read_corpus_table(spark, data_dir)
    return documents.select("doc_id", ranked_samples).select(
        "doc_id", "rank", "sample.*"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_by_cosine(
        embeddings, ForestConfig(min_cosine=0.98), scope_col="label"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the ``benchmark`` table and rank the sampled 10%."""
    documents, target = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    features = HashedNgrams(min_words=1, max_words=1, buckets=10_000)
    resampled_df = resample(
        documents,
        target,
        features,
        ResamplingConfig(percent=10, min_words=20, seed=2024),
    )
    return resampled_df.drop("n_words")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language ('und' if unknown).

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    language = F.coalesce("lang", F.lit("und"))
    return mine_collocations(
        read_corpus_table(spark, data_dir), CollocationConfig(), language
    ).selectExpr(
        "scope AS lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length and removed blocks."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", length, "repeated_blocks", "marked_blocks"
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _with_predictions(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
