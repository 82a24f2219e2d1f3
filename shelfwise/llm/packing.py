"""Pack tokenized documents into fixed-capacity training sequences.

Harmonic bin packing groups chunks into size classes by how many fit in a sequence, then fills each
class's sequences with exactly that many. It needs no global view of the corpus, so each task packs
its own partition without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from shelfwise.llm.documents import select_row_texts
from shelfwise.llm.kernels.harmonic import HarmonicRule, pack_partition
from shelfwise.llm.tokenizer_files import read_tokenizer_file

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    num_classes: int = 32,
    slack: float = 0.02,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, split it into chunks and assign them to sequences.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned
    32-bit integers. Sequence ids are unique but not consecutive.

    A chunk that would leave more than a ``slack`` fraction of its slot empty is split to exactly
    fill a slot of the next size class, and the remainder is packed the same way. ``slack``
    therefore bounds the padding; at 1, only documents longer than ``capacity`` are split.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Special tokens in the input are
    treated as plain text. A null or empty text yields only ``end_id``. Duplicate rows and rows with
    a null id are packed like any other.
    """
    if capacity < 1 or num_classes < 1 or not 0 <= slack <= 1:
        raise ValueError(
            "Capacity and classes must be positive, and slack between 0 and 1"
        )
    pack_fn = partial(
        pack_partition,
        tokenizer_json=read_tokenizer_file(docs.sparkSession, tokenizer_path).decode(),
        end_id=end_id,
        rule=HarmonicRule(capacity, num_classes, slack),
    )
    # Sort within partitions so that a retried task produces the same sequences.
    sorted_texts = select_row_texts(docs).sortWithinPartitions("doc_id", "text")
    first_sequence_id = shiftleft(spark_partition_id().cast("bigint"), 32)
    return sorted_texts.withColumn("first_sequence", first_sequence_id).mapInArrow(
        pack_fn, _PIECES_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, unpadded ``length`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
