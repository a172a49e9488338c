"""Toxic documents, learnt from document labels by multiple-instance learning.

Only documents are labelled, but single sentences offend.  A logistic model
scores sentences, and a document is toxic if any of its sentences is: the
sentence scores are combined by noisy-or.  Training through that combination
finds the offending sentences without ever seeing one labelled.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import read_documents, text_of

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 18
THRESHOLD = 0.3

# The model is fitted on so many documents of each label at most, drawn by a hash of their ids.
TRAINING_TOXIC = 1500
TRAINING_CLEAN = 3000
EPOCHS = 60

_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6, 7)
_PART = 1 << 20
# Words whose weight a scoring task remembers.
_WORDS_KEPT = 200_000


class Features:
    """Hashed features of words: the word and its beginnings, so that compounds and inflections share weight."""

    def __init__(self) -> None:
        self.known: dict[str, np.ndarray] = {}

    def of_word(self, word: str) -> np.ndarray:
        found = self.known.get(word)
        if found is None:
            found = features_of(word)
            if len(self.known) < 200_000:
                self.known[word] = found
        return found


def features_of(word: str) -> np.ndarray:
    parts = {word + "$", *(word[:k] for k in _PREFIXES if len(word) >= k)}
    return np.array([zlib.crc32(p.encode()) % BUCKETS for p in parts], np.int32)


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence that is not empty."""
    ends, starts = [], [0]
    for gap in _SENTENCE.finditer(text):
        ends.append(gap.start())
        starts.append(gap.end())
    return [(start, end) for start, end in zip(starts, [*ends, len(text)], strict=True) if end > start]


def sentences(text: str) -> list[str]:
    return [text[start:end] for start, end in sentence_spans(text)]


def _sums(groups: np.ndarray, values: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values[index]`` per group, in parts that need little memory at once."""
    total = np.zeros(n)
    for at in range(0, len(index), _PART):
        total += np.bincount(groups[at : at + _PART], values[index[at : at + _PART]], minlength=n)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    texts: list[str], labels: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 0.02
) -> tuple[np.ndarray, float]:
    """Weights and bias of the sentence model from labelled texts (Adam on the noisy-or likelihood).

    ``weight`` says how many documents each text stands for.
    """
    features, parts, sizes, document = Features(), [], [], []
    documents_with = np.zeros(BUCKETS, np.int32)
    for d, text in enumerate(texts):
        of_text = [np.zeros(0, np.int32)]
        for s in sentences(text.lower()) or [""]:
            own = [features.of_word(w) for w in set(_WORD.findall(s))]
            of_text += own
            sizes.append(sum(map(len, own)))
            document.append(d)
        parts.append(np.concatenate(of_text))
        documents_with[np.unique(parts[-1])] += 1
    index, document, n = np.concatenate(parts), np.array(document, np.int64), len(sizes)
    del parts, features
    sentence = np.repeat(np.arange(n, dtype=np.int32), sizes)
    # Features of a few documents cannot tell the classes apart.
    useful = (documents_with >= 5)[index]
    index, sentence = index[useful], sentence[useful]
    weight = weight / weight.sum()
    moments = [np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)]
    model = np.zeros(BUCKETS + 1)
    model[-1] = -5.0
    for step in range(1, epochs + 1):
        p = _sigmoid(_sums(sentence, model, index, n) + model[-1])
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(texts))
        toxic = -np.expm1(clean)
        # Slope of the loss by a sentence's logit: p if the document is clean, -p * (1 - toxic) / toxic if toxic.
        slope = np.where(labels > 0, -np.exp(clean) / np.maximum(toxic, 1e-9), 1.0) * weight
        by_sentence = p * slope[document]
        gradient = np.append(_sums(index, by_sentence, sentence, BUCKETS), by_sentence.sum())
        gradient[:-1] += decay / 100 * model[:-1]
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        model -= rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
    return model[:-1].astype(np.float32), float(model[-1])


class Model:
    """Scores sentences; remembers the weight of the first words it sees, which are the common ones."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias, self.words = weights, bias, {}

    def word(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            found = float(self.weights[features_of(word)].sum())
            if len(self.words) < _WORDS_KEPT:
                self.words[word] = found
        return found

    def judge(self, text: str) -> tuple[float, int, int]:
        """The text's score, and start and end of the sentence that contributes most to it."""
        spans = sentence_spans(text) or [(0, 0)]
        sums = [sum(map(self.word, set(_WORD.findall(text[start:end].lower())))) for start, end in spans]
        scores = _sigmoid(np.array(sums) + self.bias)
        score = float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-9)).sum()))
        return score, *spans[int(scores.argmax())]

    def score(self, text: str) -> float:
        return self.judge(text)[0]

    def worst_sentence(self, text: str) -> str:
        _, start, end = self.judge(text)
        return text[start:end]


def _share(doc_id: str = "doc_id") -> Column:
    """The remainder that splits documents into training and held-out ones."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4


def held_out() -> Column:
    return _share() == 2


def train(documents: DataFrame, labels: DataFrame, epochs: int = EPOCHS) -> Model:
    """Fits the model on labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1); rows with a NULL in either are
    ignored.  Without any labelled document every score is near 0.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    drawn = usable.where("toxic = 1").orderBy(*order).limit(TRAINING_TOXIC).unionByName(
        usable.where("toxic = 0").orderBy(*order).limit(TRAINING_CLEAN)
    )
    # At most TRAINING_TOXIC + TRAINING_CLEAN ids.
    rows = documents.select("doc_id", text_of().alias("text")).join(F.broadcast(drawn), "doc_id").toPandas()
    if rows.empty:
        return Model(np.zeros(BUCKETS, np.float32), -10.0)
    rows = rows.sort_values(["doc_id", "text"])
    toxic = rows.toxic.to_numpy()
    stands_for = {label: counts[label] / max((toxic == label).sum(), 1) for label in counts}
    weights, bias = fit(rows.text.tolist(), toxic, np.array([stands_for[label] for label in toxic]), epochs)
    return Model(weights, bias)


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a struct column ``_toxicity``: score (0 to 1), start and end of the worst sentence.

    NULL texts count as empty, positions are code points with an exclusive end,
    and of equally bad sentences the first is named.  Repeated rows get equal
    scores.  Other columns pass through; one named ``_toxicity`` is replaced.
    """
    weights, bias = model.weights, model.bias

    @F.pandas_udf("score double, start int, end int")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Model(weights, bias)
        for texts in batches:
            yield pd.DataFrame([own.judge(text) for text in texts], columns=["score", "start", "end"])

    return documents.withColumn("_toxicity", judge(text_of()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, the verdict at the threshold, and where the worst sentence stands."""
    documents = read_documents(spark, folder)
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "_toxicity.score",
        (F.col("_toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("_toxicity.start").alias("worst_start"),
        F.col("_toxicity.end").alias("worst_end"),
    )
