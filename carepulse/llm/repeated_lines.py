"""Removing lines that many documents repeat.

Documents send only hashes of their longer lines.  The hashes are range
partitioned and sorted by document, so a common line may span tasks and every
task streams through its part in constant memory.  What comes back to a
document is a compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

import hashlib
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import SPACES, keep, read_documents, text_of

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _keys(text: str) -> list[bytes | None]:
    """A 128-bit hash per line; None for lines too short to count."""
    keys = (line.strip(SPACES).translate(_LOWER) for line in text.split("\n"))
    return [
        hashlib.blake2b(k.encode(), digest_size=16).digest() if len(k) >= MIN_LINE_CHARS else None for k in keys
    ]


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per long line: its hash, its document, its position and the document's number of lines."""
    for batch in batches:
        keys, owners, at, of = [], [], [], []
        for row, text in enumerate(batch.text):
            own = _keys(text)
            found = [i for i, key in enumerate(own) if key]
            keys += [own[i] for i in found]
            at += found
            owners += [row] * len(found)
            of += [len(own)] * len(found)
        halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
        yield pd.DataFrame(
            {
                "high": halves[:, 0],
                "low": halves[:, 1],
                "doc_id": batch.doc_id.array[owners],
                "version": batch.version.to_numpy()[owners],
                "at": at,
                "of": of,
            }
        )


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Streams through sorted rows and counts the documents in each run of one line.

    Passed on are the runs that reach the limit within a batch, and the first
    and last run of every batch, which may go on in the next batch or task.
    """
    last = None
    for batch in batches:
        if batch.empty:
            continue
        documents = batch.doc_id.fillna(-1).to_numpy(np.int64), batch.version.to_numpy()
        columns = np.stack([batch.high.to_numpy(), batch.low.to_numpy(), *documents])
        previous = np.roll(columns, 1, axis=1)
        new_line = (columns[:2] != previous[:2]).any(axis=0)
        new_line[0] = True
        new_document = (columns != previous).any(axis=0)
        new_document[0] = last is None or (columns[:, 0] != last).any()
        last = columns[:, -1]
        starts = np.flatnonzero(new_line)
        counts = np.add.reduceat(new_document.astype(np.int64), starts)
        wanted = counts >= MIN_DOCUMENTS
        wanted[[0, -1]] = True
        runs = batch.iloc[starts[wanted]][["high", "low", "doc_id", "version"]]
        yield runs.assign(documents=counts[wanted])


def _bitmaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        maps = []
        for of, drop in zip(batch.of, batch["drop"], strict=True):
            kept = np.ones(of, bool)
            kept[np.asarray(drop, np.int64)] = False
            maps.append(zlib.compress(np.packbits(kept).tobytes()))
        yield pd.DataFrame({"doc_id": batch.doc_id, "version": batch.version, "bitmap": maps})


def kept_lines(bitmap: bytes | None, lines: int) -> np.ndarray:
    """The bitmap as one boolean per line; without a bitmap all lines stay."""
    if bitmap is None:
        return np.ones(lines, bool)
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=lines).astype(bool)


def _versioned(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).withColumn(
        "version", F.xxhash64("text")
    )


def line_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, version, bitmap) for every document that loses lines; ``version`` is a hash of its text.

    Lines are compared without the white space around them and with A-Z in
    lower case.  A line of 40 characters or more in 5 documents or more stays
    only in the largest doc_id that has it, there at every position.  Rows
    equal in doc_id and text are one document; a NULL doc_id counts as the
    smallest.
    """
    lines = keep(
        _versioned(documents).mapInPandas(
            _hashed, "high long, low long, doc_id long, version long, at int, of int"
        ),
        "line-hashes",
    )
    # By hash, then the largest document first: the first of a run is the one that keeps the line.
    keys = ["high", "low", F.desc_nulls_last("doc_id"), F.desc("version")]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = lines.drop("of").repartitionByRange(parts, *keys).sortWithinPartitions(*keys, "at")
    common = keep(
        streamed.mapInPandas(_runs, "high long, low long, doc_id long, version long, documents long")
        .groupBy("high", "low")
        .agg(F.max(F.struct("doc_id", "version")).alias("keeper"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .drop("documents"),
        "common-lines",
    )
    keeper = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("version") == F.col("keeper.version"))
    dropped = lines.join(common, ["high", "low"]).where(~keeper)
    return (
        dropped.groupBy("doc_id", "version", "of")
        .agg(F.collect_set("at").alias("drop"))
        .mapInPandas(_bitmaps, "doc_id long, version long, bitmap binary")
    )


def with_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, text, bitmap) for every row; the bitmap is NULL where all lines stay."""
    bitmaps = keep(line_bitmaps(documents), "line-bitmaps").select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "bitmap"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return _versioned(documents).join(bitmaps, same, "left").select("doc_id", "text", "bitmap")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, bitmap in zip(batch.text, batch.bitmap, strict=True):
            lines = text.split("\n")
            kept = kept_lines(bitmap, len(lines))
            rest = "\n".join(line for line, stays in zip(lines, kept, strict=True) if stays)
            out.append((len(lines), len(lines) - int(kept.sum()), hashlib.sha256(rest.encode()).hexdigest()))
        result = pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept_sha256"])
        yield result.assign(doc_id=batch.doc_id.array)[["doc_id", "n_lines", "n_dropped", "kept_sha256"]]


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, and a checksum of the text that stays."""
    rows = with_bitmaps(read_documents(spark, folder))
    return rows.mapInPandas(_digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
