"""Queries that apply each corpus operator to a full table. ``location`` is a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.llm.decontamination import decontaminate
from surveymart.llm.jaccard_join import compute_similarity_classes
from surveymart.llm.line_dedup import remove_repeated_blocks
from surveymart.llm.neighbours import find_nearest_neighbours
from surveymart.llm.packing import build_packing_plan
from surveymart.llm.quality import fit_quality_model, is_held_out, score_quality
from surveymart.llm.secret_scan import PLAIN_KINDS, scan_secrets
from surveymart.llm.tables import read_corpus_table
from surveymart.llm.token_counts import count_tokens
from surveymart.llm.tokenization import tokenizer_path
from surveymart.llm.url_filter import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from surveymart.storage.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Rejecting a good document costs more than keeping a bad one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Gambling, pharmacy spam, adult sites, advertising and tracking, login pages and executables.
BLOCKED_PATTERNS = (
    *("^casino^", "^casinos^", "^bets^", "^betting^", "^poker^"),
    *("^pills^", "^viagra^", "^cialis^"),
    *("^porn^", "^xxx^", "^escorts^"),
    *("^ads^", "^adserver^", "^ad^click^", "^tracking^pixel^"),
    *("/wp-login.php^", "/wp-admin/", "/download/*.exe^"),
)


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the plain-pattern matches.

    A plain pattern's span covers its full match, so an assignment's span runs from the keyword to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(
        read_corpus_table(spark, location, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's probability of being good, from a model trained without the 20% holdout set."""
    documents = read_corpus_table(spark, location, "documents")
    model = fit_quality_model(
        documents, read_corpus_table(spark, location, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page by the longest site ``rule`` matching its URL, falling back to a blocked ``pattern``."""
    sites = spark.createDataFrame(
        pa.table(list(zip(*SITE_RULES)), ["host", "path", "verdict"])
    )
    patterns = spark.createDataFrame(
        pa.table({"pattern": BLOCKED_PATTERNS})
    ).withColumn("verdict", F.lit("block"))
    pages = read_corpus_table(spark, location, "pages").select("page_id", "url")
    rule, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    verdicts = apply_url_rules(
        pages, build_site_rules(sites).union(build_pattern_rules(patterns))
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return compute_similarity_classes(read_corpus_table(spark, location, "documents"))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    tables = (
        read_corpus_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return decontaminate(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, location, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the sequence and offset of each document piece."""
    documents = read_corpus_table(spark, location, "documents")
    return build_packing_plan(
        documents, tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    ).pieces


def token_counts(
    spark: SparkSession,
    location: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's size in bytes and tokens. Pass a persistent ``cache_dir`` to reuse counts across runs."""
    documents = read_corpus_table(spark, location, "documents")
    counts = count_tokens(
        documents,
        tokenizer_path(TOKENIZER, tokenizer_dir),
        cache_dir or new_scratch_path(spark, "counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document, and count the lines removed from each document."""
    documents = read_corpus_table(spark, location, "documents")
    return remove_repeated_blocks(documents).select("doc_id", "text", "n_lines_removed")
