"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Pieces are hashed into partitions of bounded size and packed with best-fit decreasing. A partition whose sequence count
meets its lower bound is provably optimal. The remaining partitions pool the pieces of their partially filled
sequences, which are then repartitioned and repacked.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.llm.batches import map_texts, broadcast_with_code
from surveymart.llm.bin_packing import best_fit_decreasing, min_bins_lower_bound
from surveymart.llm.tokenization import ID_TYPE, Encoder, TokenizerFile
from surveymart.storage.scratch import materialize_and_measure

_PLACEMENT_SCHEMA = (
    "piece_id bigint, length bigint, sequence_id bigint, offset bigint, open boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """The assignment of pieces to sequences, with packing efficiency metrics.

    Attributes:
        pieces: The input pieces with their ``sequence_id`` and their ``offset`` in that sequence.
        n_sequences: Number of sequences used.
        lower_bound: Lower bound on the number of sequences needed by any packing of these pieces.
    """

    pieces: DataFrame
    n_sequences: int
    lower_bound: int


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, a 0-based ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. A null
    or empty ``text`` yields only the EOS token. Documents are not deduplicated, so duplicates yield duplicate pieces.
    """
    encoder = broadcast_with_code(
        documents.sparkSession, Encoder(TokenizerFile.read(tokenizer_path))
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def tokenize_and_split(texts: pa.Array) -> list[list[bytes]]:
        with_eos = (ids + eos_bytes for ids in encoder.value.encode(texts))
        return [
            [ids[i : i + bytes_per_piece] for i in range(0, len(ids), bytes_per_piece)]
            for ids in with_eos
        ]

    return (
        documents.select(
            "doc_id",
            map_texts("text", tokenize_and_split, "array<binary>").alias("pieces"),
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    partition_pieces: int = 20_000,
    max_repacks: int = 4,
) -> PackingResult:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens, contiguously from offset 0.

    Other columns bypass the packing step and are preserved in the output. Duplicate rows are packed separately. A row
    whose length is null or outside 1 to ``capacity`` gets a null sequence and offset.

    Args:
        partition_pieces: Approximate number of pieces that one task packs at a time.
        max_repacks: Maximum number of repacking passes over partitions that exceed their lower bound. A pass that does
            not reduce the number of sequences is discarded, and repacking stops early.
    """
    is_packable = F.col("length").between(1, capacity)
    pieces_with_id, metrics = materialize_and_measure(
        pieces.select(
            F.monotonically_increasing_id().alias("piece_id"),
            F.col("length").cast("bigint"),
            F.struct("*").alias("given"),
        ),
        "pieces",
        pieces=F.count_if(is_packable),
    )
    lengths = pieces_with_id.filter(is_packable).select("piece_id", "length")
    pack = partial(
        _pack_partitions, capacity=capacity, partition_pieces=partition_pieces
    )
    current_pass = pack(lengths, metrics["pieces"], seed=0)
    finalized = []
    n_sequences = current_pass.sequences
    for pass_number in range(1, max_repacks + 1):
        if current_pass.partitions == 1 or not current_pass.open_pieces:
            break
        next_pass = pack(
            current_pass.placed.filter("open"),
            current_pass.open_pieces,
            seed=pass_number,
        )
        if next_pass.sequences >= current_pass.open_sequences:
            break
        finalized.append(current_pass.placed.filter("not open"))
        n_sequences -= current_pass.open_sequences - next_pass.sequences
        current_pass = next_pass

    placements = reduce(DataFrame.union, finalized, current_pass.placed).select(
        "piece_id", "sequence_id", "offset"
    )
    output_row = (
        F.col("given")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    packed = (
        pieces_with_id.join(placements, "piece_id", "left")
        .select(output_row.alias("given"))
        .select("given.*")
    )
    # Safe to collect: the histogram has at most one row per possible length.
    sizes, counts = (
        np.array(sorted(lengths.groupBy("length").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    return PackingResult(
        packed, n_sequences, min_bins_lower_bound(sizes, counts, capacity)
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048
) -> PackingResult:
    """Tokenize and pack the documents, replacing each piece's token ids with the checksum ``ids_crc32``."""
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed output of ``tokenize_into_pieces`` into one row per sequence.

    Returns each sequence's ``ids`` with the ``doc_ids`` and ``offsets`` of its pieces.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _PackingPass:
    """The result of one packing pass.

    A piece is ``open`` (eligible for repacking) if its sequence is not full and its partition exceeds its lower bound.
    """

    placed: DataFrame
    partitions: int
    sequences: int
    open_sequences: int
    open_pieces: int


def _pack_partitions(
    pieces: DataFrame, count: int, *, seed: int, capacity: int, partition_pieces: int
) -> _PackingPass:
    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("piece_id")
        ids = partition["piece_id"].to_numpy()
        lengths = partition["length"].to_numpy()
        first_piece_idx, offset = best_fit_decreasing(lengths, capacity)
        meets_bound = np.count_nonzero(offset == 0) == min_bins_lower_bound(
            *np.unique(lengths, return_counts=True), capacity
        )
        is_underfilled = (
            np.bincount(first_piece_idx, lengths)[first_piece_idx] < capacity
        )
        columns = [
            ids,
            lengths,
            ids[first_piece_idx],
            offset,
            is_underfilled & (not meets_bound),
        ]
        return pa.table(
            columns, ["piece_id", "length", "sequence_id", "offset", "open"]
        )

    n_partitions = max(1, math.ceil(count / partition_pieces))
    partitioned = pieces.select(
        "piece_id",
        "length",
        F.pmod(F.xxhash64("piece_id", F.lit(seed)), n_partitions).alias("part"),
    )
    is_first_piece = F.col("offset") == 0
    placements, metrics = materialize_and_measure(
        partitioned.groupBy("part").applyInArrow(pack_partition, _PLACEMENT_SCHEMA),
        "packing",
        sequences=F.count_if(is_first_piece),
        open_sequences=F.count_if(is_first_piece & F.col("open")),
        open_pieces=F.count_if("open"),
    )
    return _PackingPass(placements, n_partitions, **metrics)
