"""Classify document quality by regularised quadratic discriminant analysis of text statistics.

Each document is described by a few transformed statistics: length, word length, shares of symbols, digits, capitals,
punctuation and line breaks, and how many of its words and lines are distinct. Each class gets a normal density with
a mean and a covariance shrunk towards the covariance of both classes and towards its diagonal. The score is the
posterior probability of class 1, from the difference of the log densities; the Cholesky factors are computed once.

Moments come from all labelled rows. Null and empty texts have zero statistics and are scored like others. Without
labels of both classes every score is the share of class 1, counted with one row of each class added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import map_texts, settle
from ticketlake.llm.words import NOT_SPACE, Texts, byte_class, hash_words, split_words

#: Weight of the common covariance, and of the diagonal, in each class's covariance.
TO_COMMON = 0.2
TO_DIAGONAL = 0.1
#: Smallest variance of a statistic.
FLOOR = 1e-4
FEATURES = 9

_KINDS = [np.isin(np.arange(256), list(members)) for members in (b"#*$%&|<>", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?'\"()-", b"\n")]
_LINES = byte_class((0x0A, 0x0A))


def distinct_share(hashes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Share of distinct values among those of each document; 1 where it has none."""
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    total, distinct = np.bincount(owner, minlength=size), np.bincount(owner[order][new], minlength=size)
    return np.where(total > 0, distinct / np.maximum(total, 1), 1.0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Transformed statistics of each whole text: doc_id and x (a list of `FEATURES` numbers)."""

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words, lines, size = split_words(texts, NOT_SPACE), split_words(texts, _LINES), len(texts)
        count, letters = words.counts(), np.add.reduceat(np.append(words.ends - words.starts, 0), words.first[:-1]) * (words.counts() > 0)
        chars = np.maximum(np.diff(texts.bounds), 1)
        shares = []
        for kind in _KINDS:
            running = np.concatenate([[0], np.cumsum(kind[texts.data])])
            shares.append(np.sqrt(np.diff(running[texts.bounds]) / chars))
        columns = [
            np.log1p(count), np.log1p(letters / np.maximum(count, 1)), *shares,
            distinct_share(hash_words(words), words.documents(), size) * np.log1p(count) / np.log1p(np.maximum(count, 1)),
            distinct_share(hash_words(lines), lines.documents(), size),
        ]
        values = np.stack(columns, axis=1).reshape(-1)
        return {"doc_id": batch.column("doc_id"), "x": pa.ListArray.from_arrays(np.arange(0, len(values) + 1, FEATURES, dtype=np.int32), pa.array(values))}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, x array<double>")


@dataclass
class Density:
    """Share of a class and its normal density: mean and inverse Cholesky factor of the covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: Column) -> Column:
        """Logarithm of share times density, without the constant that all classes have in common."""
        squares = F.lit(0.0)
        for row in self.whiten:
            term = F.lit(0.0)
            for n in np.flatnonzero(row):
                term = term + (x[int(n)] - float(self.mean[n])) * float(row[n])
            squares = squares + term * term
        return math.log(self.share) + float(np.log(np.diag(self.whiten)).sum()) - squares / 2


def class_moments(labelled: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Rows, mean and covariance of each class, from sums over all labelled rows."""
    x, pairs = F.col("x"), [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
    sums = labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(x[i]) for i in range(FEATURES))).alias("s"), F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("p")
    )
    moments = {}
    for row in sums.collect():
        mean, square = np.array(row.s) / row.n, np.zeros((FEATURES, FEATURES))
        for (i, j), total in zip(pairs, row.p, strict=True):
            square[i, j] = square[j, i] = total / row.n
        moments[int(row.label)] = row.n, mean, square - np.outer(mean, mean)
    return moments


def densities(moments: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> dict[int, Density]:
    """Shrink each class's covariance and factor it."""
    total = sum(n for n, _, _ in moments.values())
    common = sum(n * covariance for n, _, covariance in moments.values()) / total
    result = {}
    for label, (n, mean, own) in moments.items():
        mixed = (1 - TO_COMMON) * own + TO_COMMON * common
        mixed = (1 - TO_DIAGONAL) * mixed + TO_DIAGONAL * np.diag(np.diag(mixed)) + FLOOR * np.eye(FEATURES)
        result[label] = Density(n / total, mean, np.linalg.inv(np.linalg.cholesky(mixed)))
    return result


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Score every row of `docs` (doc_id, score), learning from the labels for which `usable` holds."""
    statistics = settle(text_statistics(docs))
    known = labels.where("quality in (0, 1)").where(F.lit(True) if usable is None else usable).select("doc_id", F.col("quality").alias("label"))
    moments = class_moments(statistics.join(known, "doc_id"))
    if len(moments) < 2:
        ones = moments.get(1, (0,))[0]
        return statistics.select("doc_id", F.lit((ones + 1) / (sum(n for n, _, _ in moments.values()) + 2)).alias("score"))
    classes = densities(moments)
    logs = statistics.select("doc_id", *(classes[label].log_density(F.col("x")).alias(f"log_{label}") for label in (0, 1)))
    return logs.select("doc_id", (1 / (1 + F.exp(F.least(F.col("log_0") - F.col("log_1"), F.lit(700.0))))).alias("score"))
