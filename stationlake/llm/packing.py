"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences.

The first pass encodes and materializes the documents, each with its offset within its partition. A running total of
the partition token counts gives each partition's offset. The second pass adds the two offsets and splits documents
at sequence boundaries. No tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.batches import apply_in_blocks, unpack_strings
from stationlake.llm.bpe import ID_TYPE, Codec
from stationlake.llm.corpus import materialize, text_or_empty

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

_ENCODED_SCHEMA = "doc_id long, part int, within long, doc_tokens long, ids binary"


def _token_to_bytes(token: int) -> bytes:
    return token.to_bytes(ID_TYPE.itemsize, "little")


def _encode_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[pa.Array], pa.Array],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    total_tokens = 0
    for batch in batches:
        ids = pc.binary_join_element_wise(
            apply_in_blocks(encoder, batch["text"]), _token_to_bytes(end_id), b""
        )
        offsets = total_tokens + unpack_strings(ids)[1] // ID_TYPE.itemsize
        total_tokens = offsets[-1]
        token_columns = {
            "within": offsets[:-1],
            "doc_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "part": batch["part"], **token_columns}
        )


def pack(
    docs: DataFrame,
    codec: Codec,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Encode documents and split them at sequence boundaries, returning one row per document segment.

    Columns: ``doc_id``; ``start``, the token offset within the document; ``length``; ``doc_tokens``, including
    ``end_id``; zero-based ``sequence_id``; ``offset`` within the sequence; and ``ids`` as little-endian 32-bit
    integers. Every sequence but the last is full. Documents are packed in the order of ``docs``, so sort or
    shuffle them first to control it.

    Every row is packed, including duplicates and rows with a null id. A null or empty text encodes to just
    ``end_id``, and a long text spans as many sequences as needed. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.spark_partition_id().alias("part"),
    )
    encode = partial(_encode_partition, encoder=codec.encoder(), end_id=end_id)
    encoded = materialize(texts.mapInArrow(encode, _ENCODED_SCHEMA), "encoded")

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    offsets = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"),
    )

    def get_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(length))

    doc_start = F.col("base") + F.col("within")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_start = F.col("sequence_id") * length
    start = F.greatest(doc_start, sequence_start)
    end = F.least(doc_end, sequence_start + length)
    byte_range = [
        (count * ID_TYPE.itemsize).cast("int")
        for count in (start - doc_start, end - start)
    ]
    return (
        encoded.join(F.broadcast(offsets), "part")
        .withColumn(
            "sequence_id",
            F.explode(
                F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
            ),
        )
        .select(
            "doc_id",
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            "doc_tokens",
            "sequence_id",
            (start - sequence_start).alias("offset"),
            F.substring("ids", byte_range[0] + 1, byte_range[1]).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from ``pack`` into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    ``ids`` is padded to ``length`` unless the token count is a power of two.
    """
    record = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(record)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(length)
        * ID_TYPE.itemsize
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids, padded_size.cast("int"), F.lit(_token_to_bytes(pad_id))
        ).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
