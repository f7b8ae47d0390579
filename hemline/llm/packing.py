"""Pack tokenised documents into training sequences with few splits and little padding.

Chunks of equal length are interchangeable, so the whole corpus is planned at once from a histogram
of lengths. The n-th chunk of each length is assigned to the n-th slot planned for that length.
The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.kernels.memo import ID_TYPE
from hemline.llm.kernels.pieces import TokenChunker
from hemline.llm.layouts import PackingLayout, plan_layouts
from hemline.llm.vocabularies import read_vocabulary
from hemline.operators.ranking import number_large_groups
from hemline.operators.skew import broadcast_if_small
from hemline.sources.storage import materialise

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = ("length", "first", "last", "copies", "first_sequence", "first_offset")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and the packed ``ids``. Null or empty text yields only the end token. Every
    row is treated as a document, even with a null or duplicate id. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_state = sc.broadcast({"definition": read_vocabulary(tokenizer_path)})

    def chunk_texts(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, which preserves the chunker's word cache.
        state = broadcast_state.value
        if "cutter" not in state:
            state["cutter"] = TokenChunker(state["definition"], end_id, capacity)
        return state["cutter"](texts)

    return (
        documents.select(
            "doc_id",
            apply_kernel(text_or_empty(), chunk_texts, "array<binary>").alias("pieces"),
        )
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
            "ids",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    assigned in ``doc_id``, ``piece`` order, nulls first, and each duplicate row gets its own slot.
    A chunk whose length is null or outside ``[1, capacity]`` gets nulls. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others pass through.
    """
    materialised = materialise(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "piece",
            "length",
            struct("*").alias("row"),
        ),
        "pieces",
    )
    valid_chunks = materialised.drop("row").where(col("length").between(1, capacity))
    length_counts = dict(valid_chunks.groupBy("length").count().collect())
    slots = _build_slots(chunks.sparkSession, plan_layouts(length_counts, capacity))
    assignments = (
        number_large_groups(valid_chunks, ["length"], ["doc_id", "piece", "row_id"])
        .join(broadcast_if_small(slots), "length")
        .where(col("position").between(col("first"), col("last")))
        .selectExpr(
            "row_id",
            "first_sequence + (position - first) DIV copies AS sequence_id",
            "first_offset + (position - first) % copies * length AS offset",
        )
    )
    return materialised.join(assignments.hint("shuffle_hash"), "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and chunk ``doc_ids`` and ``offsets``.

    The offsets mark where a trainer resets attention masks and position ids.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _build_slots(spark: SparkSession, layouts: Sequence[PackingLayout]) -> DataFrame:
    """Build one row per layout and length, covering that length's chunks ``first`` to ``last``."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first = assigned_counts[length] + 1
            assigned_counts[length] += copies * layout.repeats
            rows.append(
                (length, first, assigned_counts[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += layout.repeats
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    table = pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema
    )
    return spark.createDataFrame(table)
