"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the directory of the corpus tables. All but the last
preserve the input schema and update ``n_chars`` whenever ``text`` changes. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.functions.text import has_content
from surveymart.llm.decontamination import decontaminate
from surveymart.llm.jaccard_join import compute_similarity_classes
from surveymart.llm.line_dedup import remove_repeated_blocks
from surveymart.llm.packing import build_packing_plan
from surveymart.llm.quality import fit_quality_model, is_held_out, score_quality
from surveymart.llm.queries import QUALITY_THRESHOLD, SEQUENCE_TOKENS, TOKENIZER
from surveymart.llm.tables import read_corpus_table
from surveymart.llm.tokenization import tokenizer_path
from surveymart.operators.distinct import deduplicate_by_key
from surveymart.storage.scratch import materialize

# Above this fraction of contaminated words, a document is treated as a copy of the benchmark rather than a quotation.
MAX_BENCHMARK_SHARE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on their labels. If none are labeled, keep them all.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are scored like any other row.
    """
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return _unwrap_input_columns(
        score_quality(_wrap_input_columns(docs), model).filter(
            F.col("score") >= QUALITY_THRESHOLD
        )
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that also occur in a document with a smaller id, and drop documents left with no new content.

    This drops documents that become blank, as well as the later near duplicates in any similarity class affected by a
    removal, which the next stage could no longer detect. Similarity uses that stage's metric on the original full text.

    Rows with null or empty text or a null id pass through unchanged. Duplicate rows are all treated identically.
    """
    changed = F.col("n_lines_removed") > 0
    deduplicated_df = remove_repeated_blocks(
        _wrap_input_columns(docs), drop_near_copies=True
    ).filter(~changed | has_content("text"))
    return _unwrap_input_columns(deduplicated_df, changed=changed)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each class of near duplicates. Null and empty texts form one class.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text that sorts last.
    """
    representatives_df = compute_similarity_classes(docs).filter(
        F.col("doc_id") == F.col("class_id")
    )
    retained_df = _wrap_input_columns(docs).join(
        representatives_df, "doc_id", "left_semi"
    )
    return _unwrap_input_columns(
        deduplicate_by_key(retained_df, ["doc_id"], ["doc_id", "text"], last=True)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages.

    Each row is evaluated independently. Rows with null or empty text pass through unchanged.
    """
    decontaminated_df = decontaminate(
        _wrap_input_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    retained_df = decontaminated_df.filter(
        F.col("n_hit") <= MAX_BENCHMARK_SHARE * F.col("n_words")
    )
    return _unwrap_input_columns(retained_df, "clean_text", changed=F.col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences. Null or empty text takes one token."""
    return build_packing_plan(docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS).pieces


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_per_class),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_input_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the input columns in ``given`` to avoid name collisions with operator columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unwrap_input_columns(
    df: DataFrame, text_col: str = "text", changed: Column | None = None
) -> DataFrame:
    input_struct = F.col("given").withField("text", F.col(text_col))
    input_schema = df.schema["given"].dataType
    if changed is not None and "n_chars" in input_schema.names:
        n_chars = F.when(
            changed, F.length(text_col).cast(input_schema["n_chars"].dataType)
        ).otherwise(F.col("given.n_chars"))
        input_struct = input_struct.withField("n_chars", n_chars)
    return df.select(input_struct.alias("given")).select("given.*")
