"""Write a corpus as compressed files of token ids, in document order.

A file is a Parquet table of segments. Each holds whole documents: their ids,
sizes and one payload of independently coded, checksummed blocks. Parquet gives
the files atomic commits on any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.frames import shuffle_partitions
from millrace.llm.id_coder import decode_ids, encode_ids
from millrace.llm.texts import text_slices
from millrace.llm.token_ids import word_tokenizer

# Ids after which a segment is closed. Its blocks are coded side by side, at less cost each the more there are.
SEGMENT_IDS = 8 << 20


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Write the ids of every row's whole text, each ended by ``end_id``, to a new
    folder, by ascending ``doc_id`` (NULL first). NULL texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, written = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        docs_held: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids, doc_ids = np.concatenate(held), pa.concat_arrays(docs_held)
            lists = [pa.array([doc_ids], pa.list_(doc_ids.type)), pa.array([np.concatenate(sizes)], pa.list_(pa.int64()))]
            values = [pa.array([part], pa.int32()), pa.array([written], pa.int64()), pa.array([len(ids)], pa.int64())]
            return pa.RecordBatch.from_arrays([*values, *lists, pa.array([encode_ids(ids)], pa.binary())], names)

        for rows, texts in text_slices(batches):
            starts, ids = words.encode(texts, end_id)
            docs_held.append(rows.column("doc_id"))
            sizes.append(np.diff(starts))
            held.append(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids)
            if sum(map(len, held)) >= SEGMENT_IDS:
                yield segment()
                written += sum(map(len, held))
                docs_held, sizes, held = [], [], []
        if held:
            yield segment()

    names = ["part", "before", "tokens", "doc_ids", "sizes", "payload"]
    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
    fields = f"part int, before long, tokens long, doc_ids array<{kind}>, sizes array<long>, payload binary"
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, fields).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files, from their decoded ids: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32
    of its ids as little-endian 32-bit integers; NULL if a block of the document is
    damaged. Damage to what a whole segment shares raises an error."""
    segments = spark.read.parquet(folder)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, before, doc_ids, sizes, payload = (batch.column(c)[row] for c in names)
                ids, damaged = decode_ids(payload.as_buffer())
                raw, wrong = memoryview(ids.astype("<u4")).cast("B"), np.concatenate(([0], np.cumsum(damaged)))
                counts = sizes.values.to_numpy()
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                lost = wrong[ends] > wrong[ends - counts]
                starts = pa.array(ends - counts + before.as_py())
                parts = pa.array(np.full(len(counts), part.as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, parts, starts, pa.array(counts), pa.array(crcs, pa.int64(), mask=lost)],
                    ["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    names = ["part", "before", "doc_ids", "sizes", "payload"]
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    shifts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shift"))
    found = segments.select(*names).mapInArrow(run, f"doc_id {kind}, part int, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(shifts), "part").select(
        "doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32"
    )
