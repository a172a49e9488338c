"""Finding secrets that must not reach a training set.

Passwords behind their names, cloud access keys and long hexadecimal strings
are found by format.  Any other long string is tested for token efficiency: a
vocabulary learnt from text spells words, paths and names in pieces of several
characters, but needs a token for every character or two of a random string.
Digests and identifiers of a known form are just as random and no secrets, so
they are left out before the test.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import read_documents, text_of
from carepulse.llm.packing import encoder, read_vocabulary

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds in the order in which spans with the same start are listed; "random" are found by token efficiency.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# An assignment needs one of these words, which are looked for first.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# Whole strings of letters, digits and the signs of usual encodings.
LONG_STRING = re.compile(r"[\w+/=-]{20,}")
MAX_CHARS_PER_TOKEN = 2.0
# Longer strings are encoded in parts of this length.
PART_CHARS = 256

# MD5, SHA-1, SHA-2 and SHA-3 digests, UUIDs, and points in time.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9TZ+-]*)",
    re.IGNORECASE,
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def by_format(text: str) -> list[tuple[str, int, int]]:
    """Assigned secrets, access keys and long hexadecimal strings as (kind, start, end)."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _mixed(string: str) -> bool:
    """Whether letters, a quarter of the string at least, stand with digits, or capitals within small letters."""
    letters = re.sub(r"[^A-Za-z]", "", string)
    one_case = letters.islower() or letters.isupper() or letters[1:].islower()
    return 4 * len(letters) >= len(string) and not (one_case and not re.search("[0-9]", string))


def chars_per_token(string: str, vocabulary: tiktoken.Encoding) -> float:
    parts = [string[at : at + PART_CHARS] for at in range(0, len(string), PART_CHARS)]
    return len(string) / sum(len(vocabulary.encode_ordinary(part)) for part in parts)


def by_efficiency(text: str, known: list[tuple[str, int, int]], vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Random strings outside the ``known`` spans."""
    found, at = [], 0
    for match in LONG_STRING.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        string = match[0]
        if (at == len(known) or known[at][1] >= end) and string.isascii() and _mixed(string) and not KNOWN.fullmatch(string):
            if chars_per_token(string, vocabulary) <= MAX_CHARS_PER_TOKEN:
                found.append(("random", start, end))
    return found


def secret_spans(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per row of ``documents``: doc_id, ``base`` spans found by format and ``found`` spans of random strings.

    ``vocabulary`` is the content of a rank file.  Spans are arrays of (kind,
    start, end) ordered by start; positions are code points with an exclusive
    end.  NULL and empty texts have none, and repeated rows are reported
    separately.  No other column is read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(vocabulary)
        for batch in batches:
            base = [by_format(text) for text in batch.text]
            found = [by_efficiency(text, known, pieces) for text, known in zip(batch.text, base, strict=True)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "base": base, "found": found})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInPandas(scan, f"doc_id long, base {SPANS}, found {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    spans = secret_spans(read_documents(spark, folder), read_vocabulary())
    in_order = F.array_sort(
        F.concat("base", "found"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(0)
    )
    return spans.select(
        "doc_id",
        *[_number(kind) for kind in KINDS[:3]],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(in_order).alias("spans"),
    )
