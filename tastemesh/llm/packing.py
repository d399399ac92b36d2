"""Pack tokenized documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. Packing is solved as a cutting-stock problem over
the histogram of piece lengths, which has at most one row per possible length. Pieces are then
ranked by length, and each rank maps to a slot in one of the chosen patterns. These assignments are
joined back to the stored pieces without shuffling their token ids.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    lit,
    rpad,
    sort_array,
    struct,
)

from tastemesh.llm.batches import (
    sizes_to_offsets,
    cache_on_workers,
    offsets_to_segment_ids,
    to_binary_array,
    to_list_array,
    with_derived_columns,
)
from tastemesh.llm.cutting_stock import PackingPlan
from tastemesh.llm.tokenization import ID_TYPE, Encoder
from tastemesh.operators.anchoring import BucketedTable
from tastemesh.operators.ordering import with_position

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = "doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids: binary>>"


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split after every `capacity` tokens.

    A piece has `doc_id`, `doc_tokens`, its `start` in the document, its `length`, and its `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Every row is a
    separate document, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_and_split, encoder=encoder, end_id=end_id, capacity=capacity
    )
    kernel = cache_on_workers(docs.sparkSession, tokenize)
    tokenized = with_derived_columns(
        docs.select("doc_id", "text"), "text", _PIECES_SCHEMA, kernel
    )
    return tokenized.select("doc_id", "doc_tokens", inline_outer("pieces"))


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` in that sequence, without gaps.

    Pieces of equal length are ranked by `doc_id` and `start`, and duplicate rows each get their own
    slot. Existing `sequence_id` and `offset` columns are replaced, and all others are preserved.
    Empty input gives no rows. Raises ValueError if a `length` is null or outside 1 to `capacity`.
    """
    piece_struct = struct("*").alias("piece")
    keyed = pieces.drop("sequence_id", "offset").select(
        piece_struct, "length", "doc_id", "start"
    )
    piece_table = BucketedTable(keyed, "pieces")
    histogram = dict(piece_table.rows.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = PackingPlan(histogram, capacity)

    sort_keys = ["length", "doc_id", "start", "row_no"]
    assigned = with_derived_columns(
        with_position(piece_table.rows.select(sort_keys), sort_keys),
        "position",
        "sequence_id bigint",
        lambda positions: [plan.sequence_of(positions.to_numpy())],
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("position"))
    offset = F.sum("length").over(sequence_window) - col("length")
    assignments = assigned.select("row_no", "sequence_id", offset.alias("offset"))
    return piece_table.join(assignments).select("piece.*", "sequence_id", "offset")


def build_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids`, `n_tokens`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split(
    texts: pa.Array, encoder: Encoder, end_id: int, capacity: int
) -> list:
    token_ids, doc_offsets = encoder.encode(texts)
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    list_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_indices = offsets_to_segment_ids(list_offsets)
    starts = (np.arange(len(doc_indices)) - list_offsets[doc_indices]) * capacity
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
    piece_bytes = to_binary_array(token_ids.tobytes(), piece_offsets * ID_TYPE.itemsize)
    pieces = pa.StructArray.from_arrays(
        [starts, np.diff(piece_offsets), piece_bytes], names=["start", "length", "ids"]
    )
    return [np.diff(doc_offsets), to_list_array(pieces, list_offsets)]
