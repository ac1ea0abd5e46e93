"""Count tokens using a cache, so that the same tokenizer never encodes the same content twice.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by ``tokenizer`` version.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.llm.batches import map_texts, broadcast_with_code
from surveymart.llm.tokenization import ID_TYPE, Encoder, TokenizerFile
from surveymart.operators.joins import skew_safe_join
from surveymart.storage import files
from surveymart.storage.scratch import materialize, materialize_and_measure

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``, treating null as empty.

    Each distinct text missing from the cache in ``cache_dir`` is encoded once and appended to it. Texts are read a
    second time only if there are cache misses. Failed or concurrent runs leave at worst duplicate entries, which are
    harmless. Document IDs are passed through unchanged, so they may be null or duplicated.
    """
    spark = documents.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    partition_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(_normalise_text(text, tokenizer), 256)).alias("digest")

    doc_digests = materialize(
        documents.select("doc_id", F.octet_length(text).alias("n_bytes"), digest),
        "digests",
    )
    uncached = (
        doc_digests.select("digest")
        .distinct()
        .join(_read_cache(spark, partition_path), "digest", "left_anti")
    )
    uncached, metrics = materialize_and_measure(uncached, "misses", misses=F.count("*"))
    if metrics["misses"]:
        # With few cache misses, Spark pushes the join below the shuffle, so only the uncached texts are shuffled.
        misses = (
            documents.select(digest, "text")
            .dropDuplicates(["digest"])
            .join(uncached, "digest", "left_semi")
        )
        misses.select("digest", _token_count(spark, tokenizer)).write.parquet(
            partition_path, mode="append"
        )

    counts = (
        _read_cache(spark, partition_path)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    doc_counts = skew_safe_join(doc_digests, counts, {"digest": "digest"}, "left")
    return doc_counts.select("doc_id", F.col("n_bytes").cast("bigint"), "n_tokens")


def _normalise_text(text: Column, tokenizer: TokenizerFile) -> Column:
    """Normalise whitespace if the tokenizer ignores it, since it then cannot affect the token count."""
    return (
        F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))
        if tokenizer.reads_word_by_word
        else text
    )


def _token_count(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    encoder = broadcast_with_code(spark, Encoder(tokenizer))

    def count_batch_tokens(texts: pa.Array) -> list[int]:
        return [len(ids) // ID_TYPE.itemsize for ids in encoder.value.encode(texts)]

    return map_texts("text", count_batch_tokens, "bigint").alias("n_tokens")


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    paths = [partition_path] if files.matches(spark, partition_path) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
