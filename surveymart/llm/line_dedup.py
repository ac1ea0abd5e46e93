"""Deduplicate blocks of lines across documents, keeping the occurrence in the earliest document.

Candidate pairs match a document with the first one that contains the same line (rare lines in particular) or the same
minimal run of lines that forms a block. This yields at most three pairs per line. Each pair is aligned by patience diff
on line hashes. Texts are shuffled only once, to join them with the blocks to remove.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.names import unique_column_name
from surveymart.functions.text import strip_white_space
from surveymart.llm.jaccard_join import compute_similarity_classes
from surveymart.llm.patience import find_common_blocks
from surveymart.operators.grouping import with_group_totals
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.storage.scratch import materialize


def remove_repeated_blocks(
    documents: DataFrame,
    *,
    min_chars: int = 20,
    rare_count: int = 16,
    section_lines: int = 1024,
    drop_near_copies: bool = False,
) -> DataFrame:
    """Remove from each row's ``text`` the blocks of lines that match a document with a smaller ``doc_id``.

    Lines are trimmed before comparison. Blank lines are ignored when matching and removed only if they fall inside a
    block. Adds ``n_lines_removed`` and ``removed_blocks``, which lists each block's zero-based ``first_line`` and
    ``last_line`` and the ``earlier_id`` it matched. Returns one row per input row by default. Rows with a null text or
    id pass through unchanged. A document is never compared with itself or with rows that share its id.

    Args:
        min_chars: Minimum block size in characters. A line or run of lines of this size is removed whenever an earlier
            document contains it, regardless of its frequency.
        rare_count: Maximum number of occurrences for a line to count as rare. A more frequent line, such as a closing
            brace, generates a candidate pair only if it is the rarest within ``min_chars`` before or after it, so even
            a passage made up entirely of frequent lines generates one.
        section_lines: Longer documents are aligned in sections of this many lines, which bounds the cost per pair.
            Sections overlap, so a block spanning a boundary is fully removed but may be reported in overlapping parts.
        drop_near_copies: Block removal reduces near duplicates to fragments that are no longer similar. If true, the
            full original texts are clustered with ``compute_similarity_classes``, and in each class where any line is
            removed, only the rows with the smallest id are kept. Other classes keep all their rows.
    """
    if min(min_chars, section_lines) < 1:
        raise ValueError("min_chars and section_lines must be positive")
    sections = materialize(
        _split_sections(documents, section_lines, min_chars), "sections"
    )
    pairs = _find_candidates_by_lines(sections, min_chars, rare_count).union(
        _find_candidates_by_runs(sections, min_chars)
    )
    pairs = materialize(pairs.distinct(), "pairs")
    blocks = _align_pairs(pairs, sections, min_chars)
    if drop_near_copies:
        blocks = materialize(blocks, "found")
        documents = lookup_join(
            documents,
            _find_near_duplicates(documents, blocks),
            {"document": _document_key()},
            "left_anti",
        )
    blocks_col = unique_column_name(documents, "found")
    blocks = blocks.withColumnRenamed("found", blocks_col)
    return _remove_duplicate_blocks(
        lookup_join(documents, blocks, {"document": _document_key()}, "left"),
        F.col(blocks_col),
    ).drop(blocks_col)


class _Lines(NamedTuple):
    """Parallel lists of the hash, length and document line number of each line in a section."""

    hash: list[int]
    chars: list[int]
    number: list[int]


def _document_key() -> Column:
    """Return a composite key that sorts by id and uses a text hash to distinguish rows with the same id."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))


def _split_sections(
    documents: DataFrame, section_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per ``section`` with its non-blank ``lines``, as structs with the fields of ``_Lines``.

    Sections overlap by ``min_chars`` lines, so every minimal run of that many characters fits within one section.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        values = [F.xxhash64(line), F.length(line), line_number]
        return F.struct(
            *[value.alias(name) for name, value in zip(_Lines._fields, values)]
        )

    lines = F.transform(
        F.transform(F.split("text", "\n"), strip_white_space), build_line_struct
    )
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("lines") - min_chars, F.lit(1)),
        F.lit(section_lines),
    )
    sections = F.transform(
        starts, lambda start: F.slice("lines", start, section_lines + min_chars)
    )
    return (
        documents.dropna(subset=["doc_id", "text"])
        .select(
            _document_key().alias("document"),
            F.filter(lines, lambda line: line["chars"] > 0).alias("lines"),
        )
        .select("document", F.posexplode(sections).alias("place", "lines"))
        .select(F.struct("document", "place").alias("section"), "lines")
        .dropDuplicates(["section"])
    )


def _find_candidates_by_lines(
    sections: DataFrame, min_chars: int, rare_count: int
) -> DataFrame:
    """Pair each ``section`` with the ``earlier`` sections where its rare or locally rarest lines first occur."""
    lines = sections.select("section", F.posexplode("lines").alias("place", "line"))
    lines = lines.select("section", "place", "line.hash", "line.chars")
    line_stats = with_group_totals(
        lines, ["hash", "chars"], frequency=F.count("*"), earlier=F.min("section")
    )
    # Gaps and islands: "stretch" groups consecutive lines seen in earlier documents. Blocks occur only within these.
    island_window = Window.partitionBy("section", "stretch")
    min_freq_after = F.min("frequency").over(
        island_window.orderBy(F.col("end") - F.col("chars")).rangeBetween(
            0, min_chars - 1
        )
    )
    min_freq_before = F.min("frequency").over(
        island_window.orderBy("end").rangeBetween(1 - min_chars, 0)
    )
    is_rare = F.col("frequency") <= F.greatest(
        F.lit(rare_count), min_freq_after, min_freq_before
    )
    return (
        line_stats.filter(F.col("earlier.document.id") < F.col("section.document.id"))
        .withColumn(
            "stretch",
            F.col("place")
            - F.row_number().over(Window.partitionBy("section").orderBy("place")),
        )
        .withColumn("end", F.sum("chars").over(island_window.orderBy("place")))
        .withColumn(
            "telling", is_rare & (F.max("end").over(island_window) >= min_chars)
        )
        .filter("telling")
        .select("section", "earlier")
    )


def _find_candidates_by_runs(sections: DataFrame, min_chars: int) -> DataFrame:
    """Pair each ``section`` with the ``earlier`` sections where its runs of lines first occur.

    A run extends forwards or backwards from a short line until it reaches ``min_chars`` characters. Every short line in
    a shared block is part of such a run within that block, so it is paired with a section containing its neighbours too.
    """

    def hash_run(position: Column, step: int) -> Column:
        def extend_run(acc: Column, offset: Column) -> Column:
            line = F.get("lines", position + step * offset)
            run_hash = F.xxhash64(acc["hash"], line["hash"])
            chars = acc["chars"] + line["chars"]
            return F.when(
                acc["chars"] < min_chars,
                F.struct(run_hash.alias("hash"), chars.alias("chars")),
            ).otherwise(acc)

        initial = F.struct(
            F.lit(step).cast("bigint").alias("hash"), F.lit(0).alias("chars")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(min_chars - 1)), initial, extend_run
        )

    short_line_positions = F.array_compact(
        F.transform("lines", lambda line, i: F.when(line["chars"] < min_chars, i))
    )
    bidirectional_runs = F.flatten(
        F.transform(
            short_line_positions, lambda i: F.array(hash_run(i, 1), hash_run(i, -1))
        )
    )
    # A run that hits a section boundary before reaching min_chars has a null size.
    runs = materialize(
        sections.select("section", F.inline(bidirectional_runs)).dropna(subset="chars"),
        "runs",
    )
    return (
        with_group_totals(runs, ["hash", "chars"], earlier=F.min("section"))
        .filter(F.col("earlier.document.id") < F.col("section.document.id"))
        .select("section", "earlier")
    )


def _align_pairs(pairs: DataFrame, sections: DataFrame, min_chars: int) -> DataFrame:
    """Align the candidate pairs and return each later ``document`` with its duplicate blocks in ``found``."""

    def align_batch(later: pa.Array, earlier: pa.Array) -> pa.Array:
        def unpack_lines(section: pa.ListScalar) -> _Lines:
            return _Lines(
                *(field.to_numpy().tolist() for field in section.values.flatten())
            )

        results = [
            _find_common_line_ranges(*map(unpack_lines, pair), min_chars)
            for pair in zip(later, earlier)
        ]
        return pa.array(results, pa.list_(pa.list_(pa.int32())))

    def build_block_struct(span: Column) -> Column:
        earlier_id = F.col("earlier.document.id").alias("earlier_id")
        return F.struct(
            span[0].alias("first_line"), span[1].alias("last_line"), earlier_id
        )

    def collect_sorted_distinct(values: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(values))))

    align_udf = F.arrow_udf(align_batch, "array<array<int>>").asNondeterministic()
    earlier_sections = sections.withColumnRenamed("lines", "earlier_lines")
    return (
        skew_safe_join(
            pairs.join(sections, "section"),
            earlier_sections,
            {"section": "earlier"},
            key_source=pairs,
        )
        .withColumn("spans", align_udf("lines", "earlier_lines"))
        .groupBy("section.document")
        .agg(
            collect_sorted_distinct(F.transform("spans", build_block_struct)).alias(
                "found"
            )
        )
    )


def _find_common_line_ranges(
    later: _Lines, earlier: _Lines, min_chars: int
) -> list[list[int]]:
    blocks = find_common_blocks(later.hash, later.chars, earlier.hash, min_chars)
    return [[later.number[first], later.number[last]] for first, last in blocks]


def _find_near_duplicates(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``document`` in a near-duplicate class with duplicate blocks, except those with its smallest id."""
    texts = documents.dropna(subset=["doc_id", "text"]).select(
        _document_key().alias("doc_id"), "text"
    )
    linked = compute_similarity_classes(texts).filter(F.col("n_links") > 0)
    members = materialize(
        linked.select(F.col("doc_id").alias("document"), "class_id"), "copies"
    )
    affected_classes = (
        members.join(blocks.filter(F.size("found") > 0), "document", "left_semi")
        .select("class_id")
        .distinct()
    )
    later_members = members.filter(F.col("class_id.id") < F.col("document.id"))
    return skew_safe_join(
        later_members, affected_classes, {"class_id": "class_id"}, "left_semi"
    ).select("document")


def _remove_duplicate_blocks(documents: DataFrame, blocks: Column) -> DataFrame:
    lines_col = unique_column_name(documents, "lines")
    removed_col = unique_column_name(documents, "removed")
    block_line_numbers = F.transform(
        blocks, lambda block: F.sequence(block["first_line"], block["last_line"])
    )
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_numbers, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduplicated_text, "text"),
        "n_lines_removed": F.zeroifnull(
            F.array_size(F.array_distinct(removed_col))
        ).cast("bigint"),
        "removed_blocks": F.coalesce(blocks, F.array()),
    }
    temp_columns = {
        lines_col: F.when(blocks.isNotNull(), F.split("text", "\n")),
        removed_col: F.flatten(block_line_numbers),
    }
    return (
        documents.withColumns(temp_columns)
        .withColumns(output_columns)
        .drop(*temp_columns)
    )
