"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All but the last return the
``documents`` schema. ``run`` materializes each stage as Parquet in the shared directory before the next reads it.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty result
for empty input. Extra columns pass through, except that the last stage overwrites those named like its outputs.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from roadflow.llm import bpe, line_dedup, mixing, quality, simhash
from roadflow.llm.corpus import unwrap_rows, wrap_rows
from roadflow.llm.queries import cyclic_targets, default_rank_path, read_documents
from roadflow.llm.runtime import stored
from roadflow.session import get_spark_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and update ``n_chars`` for shortened texts.

    No rows are dropped. A duplicate of an earlier text becomes empty, and the next stage keeps only one such row.
    Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    # Clear the text in the row struct to avoid shuffling the full text along with its chunks.
    wrapped_df = wrap_rows(docs, col("doc_id"), col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduplicated_df = line_dedup.remove_repeated_chunks(wrapped_df)
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(col("n_removed_lines") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(deduplicated_df, **updates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ID. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Copies keep their ID."""
    return mixing.mix(docs, cyclic_targets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the tokens decode to the original text.

    Null text is treated as an empty string.
    """
    rank_path = default_rank_path()
    encoded_df = bpe.encode_documents(
        wrap_rows(docs, col("text")), rank_path, ids_only=True
    )
    decoded_df = bpe.decode_documents(encoded_df, rank_path)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": bpe.token_count("token_ids"),
    }
    return unwrap_rows(decoded_df, **token_columns, round_trips=round_trips).drop(
        "text"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. An empty corpus produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from ``python`` or ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    args = parser.parse_args(argv)
    run(spark or get_spark_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
