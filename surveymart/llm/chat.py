r"""Format conversations as ChatML for training, with a loss mask over the assistant messages.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by adding one backslash wherever ``<`` is followed by
zero or more backslashes and a ``|``, and roles are URL-encoded. This prevents special token injection and lets
``parse_conversations`` restore every turn exactly. Null texts and roles become empty strings. All processing runs in
the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.llm.reply_trees import select_best_branches
from surveymart.operators.distinct import deduplicate_by_key
from surveymart.operators.joins import find_hot_keys, skew_safe_join
from surveymart.operators.numbering import with_group_row_number
from surveymart.sizing import has_small_inputs
from surveymart.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Digests only need to be unique among the texts of one tree.
_DIGEST_BYTES = 16


def format_reply_trees(
    messages: DataFrame, *, per_tree: int = 1, part_turns: int = 1024
) -> DataFrame:
    """Format each tree's best root-to-leaf paths, ranked by ``select_best_branches``, as one conversation per path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Rows with a null tree
    or message id are dropped, and the rest are deduplicated on those two ids, keeping the highest score.

    Returns ``tree_id``, ``branch``, ``score``, ``n_turns``, ``part``, ``n_parts``, the formatted ``text``, and
    ``loss_spans``: the ``start`` and exclusive ``end`` of each assistant text in it, in code points. A conversation of
    more than ``part_turns`` turns is split across several rows, whose texts concatenate in ``part`` order.
    """
    nodes = messages.dropna(subset=["tree_id", "message_id"])
    nodes = nodes.select(
        "tree_id", "message_id", "parent_id", "score", "role", _digest()
    )
    nodes = deduplicate_by_key(
        nodes,
        ["tree_id", "message_id"],
        ["score", "parent_id", "role", "digest"],
        last=True,
    )
    return _format_trees(
        nodes, messages.select("tree_id", "text"), per_tree, part_turns
    )


def format_turns(turns: DataFrame, *, part_turns: int = 1024) -> DataFrame:
    """Format linear conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) as ``format_reply_trees`` does.

    ``conv_id`` becomes ``tree_id``, and rows where it is null are dropped. All remaining rows are turns, including
    duplicates. Null ``turn`` values sort last, and ties are broken by role and then by the SHA-256 of the text.
    """
    turns = turns.select(
        F.col("conv_id").alias("tree_id"), "turn", "role", "text"
    ).dropna(subset="tree_id")
    turn_keys = turns.select(
        "tree_id", F.isnull("turn").alias("last"), "turn", "role", _digest()
    )
    nodes = with_group_row_number(
        turn_keys, "message_id", ["tree_id"], ["last", "turn", "role", "digest"]
    ).select(
        "tree_id",
        "message_id",
        F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"),
        F.lit(None).cast("double").alias("score"),
        "role",
        "digest",
    )
    return _format_trees(nodes, turns.select("tree_id", "text"), 1, part_turns)


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` (``role``, ``text``) and ``loss_text``, using only ``text`` and ``loss_spans``."""

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = F.split(raw_turn, "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            _unescape_special_tokens(role_and_text[1]).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return _unescape_special_tokens(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    raw_turns = F.regexp_extract_all(
        "text", F.lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    )
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return formatted.withColumns(
        {"turns": F.transform(raw_turns, parse_turn), "loss_text": loss_text}
    )


def _format_trees(
    nodes: DataFrame, texts: DataFrame, per_tree: int, part_turns: int
) -> DataFrame:
    """Select branches without the text column, then join the texts back by digest and format the conversations."""
    if min(per_tree, part_turns) < 1:
        raise ValueError("per_tree and part_turns must be positive")
    nodes = materialize(nodes, "links")
    messages = nodes.select("tree_id", "message_id", "role", "digest")
    selected = (
        select_best_branches(nodes, per_tree)
        .join(messages, ["tree_id", "message_id"])
        .drop("message_id")
    )
    tree_hash = F.xxhash64("tree_id")
    if has_small_inputs(texts) or not (hot_keys := find_hot_keys(nodes, tree_hash)):
        return _build_conversations(_join_texts_by_tree(selected, texts), part_turns)
    selected = materialize(selected, "paths")
    is_hot = tree_hash.isin(list(hot_keys))
    non_skewed = _join_texts_by_tree(selected.filter(~is_hot), texts.filter(~is_hot))
    skewed = _join_texts_by_digest(selected.filter(is_hot), texts.filter(is_hot))
    return _build_conversations(non_skewed, part_turns).union(
        _build_conversations(skewed, part_turns)
    )


def _join_texts_by_tree(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts with a single shuffle on ``tree_id``, so building the conversations needs no further shuffle."""
    return (
        texts.unionByName(selected, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn("digest", F.coalesce("digest", _digest()))
        .withColumn(
            "text",
            F.first("text", ignorenulls=True).over(
                Window.partitionBy("tree_id", "digest")
            ),
        )
        .filter(F.isnotnull("position"))
    )


def _join_texts_by_digest(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts for trees larger than an average task's input. These span partitions, so texts are reshuffled."""
    distinct_texts = texts.select("tree_id", _digest(), "text").dropDuplicates(
        ["tree_id", "digest"]
    )
    # The salt is derived from the leading columns, and only position distinguishes repeats of a text on one path.
    reordered = selected.select("position", *selected.drop("position").columns)
    return skew_safe_join(
        reordered, distinct_texts, {"tree_id": "tree_id", "digest": "digest"}
    )


def _build_conversations(messages: DataFrame, part_turns: int) -> DataFrame:
    turn = F.struct(
        "position",
        F.concat(
            F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
        ).alias("opening"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("body"),
        F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained"),
    )
    part = F.floor(F.col("position") / part_turns).alias("part")
    n_parts = F.ceil(F.col("n_turns") / part_turns).alias("n_parts")
    formatted_turns = F.transform(
        "turns", lambda turn: F.concat(turn["opening"], turn["body"], F.lit(TURN_END))
    )
    return (
        messages.groupBy("tree_id", "branch", "score", "n_turns", part, n_parts)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumns(
            {
                "text": F.array_join(formatted_turns, ""),
                "loss_spans": _compute_loss_spans(F.col("turns")),
            }
        )
        .drop("turns")
    )


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["opening"])
        end = start + F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], with_span).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def _digest() -> Column:
    return (
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        .substr(1, _DIGEST_BYTES)
        .alias("digest")
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")
