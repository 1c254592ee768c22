"""Packing of documents into training sequences without padding and without mixing.

A document's tokens are cut into pieces whose lengths are powers of two: as many full
sequences as fit, then the binary digits of the rest, longest first.  Every piece is a sequence
of its own, so none crosses documents and none needs padding.  ``write_buckets`` stores
sequences of equal length together, for readers that build batches from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from requeue.llm.tables import table, with_memory_returned
from requeue.llm.word_codes import default_vocabulary, send_vocabulary, task_encoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two of at most ``longest`` (one itself) that add up to ``tokens``, in falling order."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(
    docs: DataFrame, files: tuple[str, str], end_token: int, longest: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: doc_id, start, length, tokens, doc_tokens, sequence_id, offset.

    ``tokens`` holds the ids as little-endian 32-bit numbers; the document's last is
    ``end_token``, so that a null or empty text still gives one piece.  ``files`` names the
    encoder's files (see ``send_vocabulary``).  Rows that repeat a doc_id are packed each for
    itself, and a null doc_id stays null.  Nothing is shuffled: a sequence number is the
    piece's place within its input partition, which a rerun of a task gives again.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    @arrow_udf("array<struct<start:long,length:long,tokens:binary,doc_tokens:long>>")
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(*files)
        for coded in chain.from_iterable(map(encoder.encode, with_memory_returned(texts))):
            after = coded.offsets.to_numpy()[1:]
            # With the end tokens in place, the pieces follow each other in one buffer without a gap.
            tokens = np.insert(coded.values.to_numpy(), after, end_token).astype("<i4")
            totals = np.diff(after, prepend=0) + 1
            cut = [binary_lengths(total, longest) for total in totals.tolist()]
            counts = np.fromiter(map(len, cut), np.int64, len(cut))
            lengths = np.fromiter(chain.from_iterable(cut), np.int64)
            places = np.concatenate([[0], np.cumsum(lengths)])
            firsts = np.repeat(np.cumsum(totals) - totals, counts)
            buffers = [None, pa.py_buffer((places * 4).astype(np.int32)), pa.py_buffer(tokens)]
            columns = {
                "start": pa.array(places[:-1] - firsts), "length": pa.array(lengths),
                "tokens": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                "doc_tokens": pa.array(np.repeat(totals, counts).astype(np.int64)),
            }
            rows = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), rows)

    cut = docs.select("doc_id", F.explode(pieces("text")).alias("piece"))
    return cut.select(
        "doc_id", "piece.*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder for each length; nothing is shuffled."""
    packed.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    files = send_vocabulary(spark, default_vocabulary())
    pieces = pack(table(spark, tables_dir, "documents"), files, END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
