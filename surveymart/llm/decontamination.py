"""Detect and remove benchmark contamination in documents.

Benchmark items are tokenized and indexed in a broadcast suffix automaton. Each document is streamed through it, and the
longest match at each word identifies passages that are too long, or cover too much of an item, to be coincidental. If
the benchmark fits in one automaton, this takes a single pass with no shuffle. A larger benchmark, regardless of size,
is sharded and takes one extra pass: a Bloom filter selects candidate passages, and tasks build per-shard automata to
scan only those. Modified texts are rechecked against the filter and all shards until no hits remain.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from surveymart.functions.names import unique_column_name
from surveymart.llm.batches import (
    map_texts,
    broadcast_with_code,
    text_slices,
    with_fields,
)
from surveymart.llm.suffix_automaton import ROOT, SuffixAutomaton
from surveymart.llm.window_screen import build_bloom_filter, window_sizes
from surveymart.llm.words import Words, find_true_runs, split_words
from surveymart.operators.joins import skew_safe_join
from surveymart.storage.scratch import materialize, materialize_and_measure

_FINDINGS_SCHEMA = """
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint>>, clean_text binary
"""
_HITS_SCHEMA = "passage binary, longest_match bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>"
# Approximate passage bytes a task scans per byte of benchmark items, to amortize building its automaton.
_BLOCK_RATIO = 8


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = 2 << 20,
    screen_bytes: int = 64 << 20,
) -> DataFrame:
    """Match each row's full ``text`` against the benchmark items (``item_id``, ``text``) and append the findings.

    Text is tokenized by ``llm.words``. A word is a hit if it is part of a match of ``window`` consecutive words of an
    item, or of a shorter match spanning the fraction ``coverage`` of that item. Null texts have no words, items without
    words never match, and items with a null id are matched but not listed. Returns one row per input row, adding:

    - ``n_words`` and ``n_hit``: the total and hit word counts;
    - ``longest_match``: the length in words of the longest contiguous match with one item that ends at a hit;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the ``start`` and exclusive ``end`` word offsets of each run of hits;
    - ``clean_text``: the text with each span, and any new match created by a removal, replaced by a newline.

    Args:
        shard_bytes: Approximate bytes of item text per automaton. An automaton uses about 130 times as much memory in
            each Python process. Sharding does not affect the hits or ``clean_text``, but ``longest_match`` considers
            only items in the same shard as the matched item.
        screen_bytes: Maximum size of the Bloom filter used for a sharded benchmark. False positives rise noticeably
            once the items are about five times this size, which increases runtime but does not affect results.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive, and coverage above 0 and at most 1")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.col("text") != "")
        .distinct()
    )
    item_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shards = math.ceil(item_bytes / shard_bytes)
    findings_col = unique_column_name(documents, "found")
    if shards == 1:
        index = broadcast_with_code(
            documents.sparkSession, BenchmarkIndex(items.toArrow(), window, coverage)
        )
        scanned = documents.withColumn(findings_col, _scan(index))
    else:
        items = materialize(items, "items")
        bloom_filter = broadcast_with_code(
            documents.sparkSession,
            build_bloom_filter(items, window, coverage, min(item_bytes, screen_bytes)),
        )
        build_index = partial(BenchmarkIndex, window=window, coverage=coverage)
        findings = _find_contamination(
            documents,
            bloom_filter,
            partial(_search, items, shards, _BLOCK_RATIO * shard_bytes, build_index),
        )
        bloom_filter.destroy()
        joined = skew_safe_join(
            documents,
            findings.withColumnRenamed("found", findings_col),
            {"document": _digest()},
            "left",
        )
        scanned = joined.withColumn(
            findings_col, F.coalesce(findings_col, _empty_findings())
        )
    clean_text = F.coalesce(F.col(findings_col)["clean_text"].cast("string"), "text")
    return with_fields(
        scanned, F.col(findings_col).withField("clean_text", clean_text)
    ).drop(findings_col)


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _empty_findings() -> Column:
    def build_empty_findings(texts: pa.Array) -> list[tuple]:
        return [
            (n_words, 0, 0, [], [], None)
            for n_words in np.diff(split_words(texts).bounds).tolist()
        ]

    return map_texts("text", build_empty_findings, _FINDINGS_SCHEMA)


def _find_contamination(
    documents: DataFrame,
    bloom_filter: Broadcast,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the digest (``document``) and findings (``found``) of each distinct contaminated text.

    Every removal deletes at least one word, so the loop always terminates.
    """
    texts = documents.select(_digest().alias("document"), "text")
    pass_results = []
    while True:
        pass_result = materialize(_run_removal_pass(texts, bloom_filter, search), "cut")
        pass_results.append(pass_result.withColumn("depth", F.lit(len(pass_results))))
        if pass_result.isEmpty():
            break
        texts = pass_result.select("document", F.col("found.clean_text").alias("text"))
    findings = F.min_by("found", "depth").withField(
        "clean_text", F.max_by("found.clean_text", "depth")
    )
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("document")
        .agg(findings.alias("found"))
    )


def _run_removal_pass(
    texts: DataFrame, bloom_filter: Broadcast, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each contaminated ``document`` with its findings in ``found``. ``clean_text`` may contain new hits."""

    def to_document_offsets(span: Column) -> Column:
        return F.struct(
            *[
                (span[bound] + F.col("first_word")).alias(bound)
                for bound in ("start", "end")
            ]
        )

    passages = map_texts(
        "text",
        lambda batch: bloom_filter.value.passages(batch),
        "array<struct<first_word: bigint, text: binary>>",
    )
    prefiltered = texts.withColumn("passages", passages).where(F.size("passages") > 0)
    candidates = materialize(prefiltered.dropDuplicates(["document"]), "suspects")
    occurrences = candidates.select("document", F.inline("passages")).withColumn(
        "passage", _digest()
    )
    hits = materialize(search(occurrences.select("passage", "text").distinct()), "hits")
    array_aggs = [
        F.flatten(F.collect_set(column)).alias(column)
        for column in ("spans", "item_ids")
    ]
    hits_by_document = (
        skew_safe_join(occurrences.drop("text"), hits, {"passage": "passage"})
        .withColumn("spans", F.transform("spans", to_document_offsets))
        .groupBy("document")
        .agg(
            F.struct(*array_aggs, F.max("longest_match").alias("longest_match")).alias(
                "hits"
            )
        )
    )
    findings = map_texts("text", _remove_hits, _FINDINGS_SCHEMA, F.col("hits"))
    return candidates.join(hits_by_document, "document").select(
        "document", findings.alias("found")
    )


def _remove_hits(texts: pa.Array, found: pa.Array) -> list[tuple]:
    rows = []
    for text, hits in zip(texts.to_pylist(), found.to_pylist()):
        words = _tokenize(text)
        spans = _merge_spans((span["start"], span["end"]) for span in hits["spans"])
        n_hit = sum(end - start for start, end in spans)
        item_ids = sorted(set(hits["item_ids"]))
        rows.append(
            (
                len(words.text),
                n_hit,
                hits["longest_match"],
                item_ids,
                spans,
                _remove_spans(text, words, spans),
            )
        )
    return rows


def _search(
    items: DataFrame,
    shards: int,
    block_bytes: int,
    index_of: Callable[[pa.Table], BenchmarkIndex],
    passages: DataFrame,
) -> DataFrame:
    """Return a ``_HITS_SCHEMA`` row per passage and shard with a hit. A task scans one block against one shard."""
    schema = to_arrow_schema(DataType.fromDDL(_HITS_SCHEMA))

    def scan_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return schema.empty_table()
        index = index_of(shard)
        texts = block["text"].cast(pa.large_binary()).combine_chunks()
        rows = [
            {
                "passage": block["passage"][batch_slice.start + text_idx].as_py(),
                "longest_match": hits.longest_match,
                "item_ids": sorted(hits.item_ids - {None}),
                "spans": _merge_spans(hits.spans),
            }
            for batch_slice in text_slices(texts)
            for text_idx, hits in index.find(split_words(texts[batch_slice])).items()
        ]
        return pa.Table.from_pylist(rows, schema)

    def hash_bucket(n_buckets: int, *keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    passages, metrics = materialize_and_measure(
        passages, "passages", size=F.sum(F.octet_length("text"))
    )
    if not metrics["size"]:
        return passages.sparkSession.createDataFrame(schema.empty_table())
    n_blocks = math.ceil(metrics["size"] / block_bytes)
    replicated_dfs = (
        items.withColumn("shard", hash_bucket(shards, "item_id", "text")).withColumn(
            "block", explode_buckets(n_blocks)
        ),
        passages.withColumn("block", hash_bucket(n_blocks, "passage")).withColumn(
            "shard", explode_buckets(shards)
        ),
    )
    grouped_items, grouped_passages = (
        df.groupBy("shard", "block") for df in replicated_dfs
    )
    return grouped_items.cogroup(grouped_passages).applyInArrow(
        scan_block, _HITS_SCHEMA
    )


@dataclass
class Hits:
    """Benchmark matches in a single text. Word spans may overlap."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0


class BenchmarkIndex:
    """Suffix automaton over benchmark items that marks the states where an item's windows end."""

    def __init__(self, items: pa.Table, window: int, coverage: float) -> None:
        words = split_words(items["text"].combine_chunks().cast(pa.large_binary()))
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:end] for start, end in pairwise(words.bounds)]
        sizes = window_sizes(words, window, coverage).tolist()
        self._vocabulary = encoded.dictionary
        self._shortest = min(filter(None, sizes), default=1)
        self._automaton = automaton = SuffixAutomaton(sequences)

        # State -> window length -> ids of the items containing that window.
        self._windows: dict[int, dict[int, list[str | None]]] = {}
        for item_id, sequence, size in zip(
            items["item_id"].to_pylist(), sequences, sizes
        ):
            for state in set(automaton.windows(sequence, size)):
                self._windows.setdefault(state, {}).setdefault(size, []).append(item_id)
        self._nearest_marked = [ROOT] * len(automaton.link)
        for state in automaton.shortest_first():
            inherited = self._nearest_marked[automaton.link[state]]
            self._nearest_marked[state] = state if state in self._windows else inherited

    def find(self, words: Words) -> dict[int, Hits]:
        """Return hits keyed by text index, omitting texts with no hits."""
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        hits_by_text: dict[int, Hits] = defaultdict(Hits)
        for start, end in self._stretches(tokens >= 0, words.bounds):
            text_idx = int(words.text[start])
            first_word = start - int(words.bounds[text_idx])
            for match_end, (state, length) in enumerate(
                self._automaton.matches(tokens[start:end].tolist()), first_word + 1
            ):
                while (state := self._nearest_marked[state]) != ROOT:
                    for size, item_ids in self._windows[state].items():
                        if size <= length:
                            hits = hits_by_text[text_idx]
                            hits.spans.append((match_end - size, match_end))
                            hits.item_ids.update(item_ids)
                            hits.longest_match = max(hits.longest_match, length)
                    state = self._automaton.link[state]
        return dict(hits_by_text)

    def _stretches(
        self, in_vocabulary: np.ndarray, text_bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return runs of in-vocabulary words long enough to match, since any other word resets the automaton."""
        starts, ends = find_true_runs(in_vocabulary, text_bounds)
        long_enough = ends - starts >= self._shortest
        return zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _scan(index: Broadcast) -> Column:
    def scan_batch(texts: pa.Array) -> list[tuple]:
        words = split_words(texts)
        hits_by_text = index.value.find(words)
        rows = []
        for text_idx, n_words in enumerate(np.diff(words.bounds).tolist()):
            hits = hits_by_text.get(text_idx) or Hits()
            spans = _merge_spans(hits.spans)
            clean_text = (
                _remove_until_clean(texts[text_idx].as_py(), spans, index.value)
                if spans
                else None
            )
            n_hit = sum(end - start for start, end in spans)
            rows.append(
                (
                    n_words,
                    n_hit,
                    hits.longest_match,
                    sorted(hits.item_ids - {None}),
                    spans,
                    clean_text,
                )
            )
        return rows

    return map_texts("text", scan_batch, _FINDINGS_SCHEMA)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_until_clean(
    text: bytes, spans: list[tuple[int, int]], index: BenchmarkIndex
) -> bytes:
    words = _tokenize(text)
    while spans:
        text = _remove_spans(text, words, spans)
        words = _tokenize(text)
        spans = _merge_spans(index.find(words).get(0, Hits()).spans)
    return text


def _tokenize(text: bytes) -> Words:
    return split_words(pa.array([text], pa.large_binary()))


def _remove_spans(text: bytes, words: Words, spans: list[tuple[int, int]]) -> bytes:
    ends = words.starts + words.sizes
    retained_ranges = zip(
        [0, *(ends[end - 1] for _, end in spans)],
        [*(words.starts[start] for start, _ in spans), None],
    )
    return b"\n".join(text[start:end] for start, end in retained_ranges)
