"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences and a remainder.  The remainders are
packed first-fit decreasing: each goes, longest first, into the first sequence
with room for it, which a tournament tree over the free room finds in
logarithmic time.  Groups of documents, dealt at random, are packed
independently, so no task ever sees more than one group.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import in_parts, read_documents

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 1024
# A group holds about so many documents, or fewer if their texts reach so many bytes.
DOCUMENTS_PER_GROUP = 4000
GROUP_BYTES = 16 << 20
END_OF_DOCUMENT = 0

# The vocabulary's own split pattern and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Every piece with its id, from a rank file's content."""
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte-bpe", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary), special_tokens=SPECIAL
    )


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; the items must come longest first.

    The leaves of the tree are bins and hold their free room; every inner node
    holds the larger of its two children.  Walking down from the root, left
    where the left child has room, ends at the first bin that fits.
    """
    n = max(len(lengths), 1)
    leaves = 1 << (n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(
    documents: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, seed: int = 5, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Every token of every document in exactly one piece of a sequence.

    Returns one row per piece: doc_id, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  A document is its token
    ids and a closing 0, so a NULL or empty text is one token.  Repeated rows
    are packed like separate documents.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(vocabulary)
        for batch in in_parts(batches):
            ids = [
                np.asarray([*tokenizer.encode(text or "", allowed_special="all"), END_OF_DOCUMENT], "<u4").tobytes()
                for text in batch.text
            ]
            yield pd.DataFrame({"group": batch.group, "doc_id": batch.doc_id, "ids": ids})

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tokens = group.ids.map(len).to_numpy() // 4
        full, rest = tokens // capacity, tokens % capacity
        order = np.lexsort((group.doc_id.fillna(-1).to_numpy(), -rest))
        order = order[rest[order] > 0]
        bins, offsets = first_fit(rest[order], capacity)
        # Whole sequences first, then the shared ones; numbers are unique across groups.
        owner = np.concatenate([np.repeat(np.arange(len(group)), full), order])
        at = np.concatenate([np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full), full[order]]) * capacity
        length = np.concatenate([np.full(full.sum(), capacity), rest[order]])
        sequence = np.concatenate([np.arange(full.sum()), full.sum() + bins]) + (int(key[0]) << 32)
        ids = group.ids.to_numpy()
        return pd.DataFrame(
            {
                "doc_id": group.doc_id.array[owner],
                "start": at,
                "length": length,
                "ids": [ids[o][4 * a : 4 * (a + n)] for o, a, n in zip(owner, at, length, strict=True)],
                "doc_tokens": tokens[owner],
                "sequence_id": sequence,
                "offset": np.concatenate([np.zeros(full.sum(), np.int64), offsets]),
            }
        )

    rows, size = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(rows // DOCUMENTS_PER_GROUP, size // group_bytes) + 1
    deal = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.monotonically_increasing_id()), F.lit(groups))
    dealt = documents.select(deal.alias("group"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = dealt.mapInPandas(encoded, "group long, doc_id long, ids binary")
    return ids.groupBy("group").applyInPandas(packed, PIECES)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of the byte-level tokenizer, from ``folder`` or TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_documents(spark, folder), read_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
