"""Predefined queries that run the corpus operators on a directory of ``documents`` and ``embeddings`` Parquet data."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from roadflow.llm import (
    bpe,
    language_id,
    language_model,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    top_k,
)
from roadflow.sources import files
from roadflow.sources.exports import export_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
_SINGLE_SPLIT_BYTES = 128 * 2**20

# Independent DuckDB reference implementation of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A corpus stored in one small file is repartitioned, because processing all its text in a single task would be slow.
    """
    path = export_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and files.get_size_bytes(spark, path) <= _SINGLE_SPLIT_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def default_rank_path() -> str:
    """Return the path of the BPE rank file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def cyclic_targets(docs: DataFrame) -> DataFrame:
    """Compute per-source target sizes, assigning ``SOURCE_WEIGHTS`` round-robin.

    The targets preserve the total corpus size and upsample each source by at most 3x.
    """
    return mixing.source_targets(
        mixing.with_cyclic_weights(mixing.source_sizes(docs), SOURCE_WEIGHTS)
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long repeated substrings and return each document's removal counts and a hash of its remaining bytes."""
    deduplicated_df = substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors_df = top_k.quantize(spark.read.parquet(export_path(data_dir, "embeddings")))
    return top_k.top_k(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with one of seven folds held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", _in_fold(2, 7).alias("held_out")
    )
    model = language_model.fit_suffix_tree(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = language_model.score_documents(docs, model)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash, with the minimum id and the size of its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words and copies sampled from each document, with its source's target word count."""
    docs = read_documents(spark, data_dir)
    plan_df = mixing.plan_copies(docs, cyclic_targets(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and the result of all rules."""
    is_short_or_repetitive = arrays_overlap(
        "broken_rules", lit(["n_words", "repeat_word_ratio"])
    )
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        is_short_or_repetitive.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    rank_path = rank_path or default_rank_path()
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(read_documents(spark, data_dir), rank_path), rank_path
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing chunks of lines that occur earlier in the corpus."""
    deduplicated_df = line_dedup.remove_repeated_chunks(read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, using profiles trained with one of three folds held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    profiles = language_id.fit_language_profiles(docs.filter(~col("held_out")))
    labelled_df = language_id.identify_languages(docs, profiles)
    return labelled_df.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
