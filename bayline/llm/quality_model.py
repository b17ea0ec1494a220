"""Score the quality of documents with a regularised quadratic discriminant.

Each document becomes a short vector of transformed statistics of its whole text.  Every
class has a Gaussian whose covariance is shrunk towards a scaled identity; the score is the
logistic of the difference of the log densities, which are Mahalanobis distances taken with
Cholesky factors computed once.

Statistics are computed where a document is read.  Training adds up sums and products per
class on the executors, so it uses every labelled row and its result has a fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.llm.text import whole_text
from bayline.session import write_and_read

SHRINKAGE = 0.05
NEUTRAL_WORDS, NEUTRAL_LETTERS = 20, 5
STATISTICS = ["word_length", "upper", "digits", "symbols", "separators", "punctuation",
              "repeated_words", "commonest_word", "same_as_last", "short_words", "repeated_lines"]

_CLASSES = np.zeros((256, 5))
_CLASSES[65:91, 0] = 1                                    # upper case
_CLASSES[48:58, 1] = 1                                    # digits
_CLASSES[list(b"#*$%&<>@^~_=+\\{}[]"), 2] = 1             # symbols
_CLASSES[list(b"|/"), 3] = 1                              # separators
_CLASSES[list(b".,;:!?'\"()-"), 4] = 1                    # punctuation


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one UTF-8 text.

    Every share is taken as if ``NEUTRAL_WORDS`` ordinary words stood before the text, so
    that a few odd words in a short text, or an empty one, say little.
    """
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n, letters = len(words) + NEUTRAL_WORDS, lengths.sum() + NEUTRAL_WORDS * NEUTRAL_LETTERS
    of_class = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / letters
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log(letters / n), *np.sqrt(of_class),
            np.sqrt((len(words) - len(counts)) / n), np.sqrt(max(counts.values(), default=0) / n),
            np.sqrt(sum(map(eq, words, words[1:])) / n),
            (np.count_nonzero(lengths <= 3) + NEUTRAL_WORDS * 0.4) / n,
            np.sqrt((len(lines) - len(set(lines))) / (len(lines) + 2))]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``statistics``; a null text counts as an empty one."""
    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return docs.withColumn("statistics", statistics_of(whole_text(text_col).cast("binary"))).drop(text_col)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians and the log odds of class 1."""

    means: np.ndarray      # class x statistic
    factors: np.ndarray    # inverse Cholesky factors of the covariances
    offset: float          # log prior odds and the difference of the log determinants

    def scores(self, rows: np.ndarray) -> np.ndarray:
        far = [np.square((rows - mean) @ factor.T).sum(axis=1) for mean, factor in zip(self.means, self.factors)]
        return 1 / (1 + np.exp(-np.clip((far[0] - far[1]) / 2 + self.offset, -500, 500)))


def class_sums(labelled: DataFrame, label_col: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per class: rows, sums and sums of products of the statistics, added up by Spark."""
    size = len(STATISTICS)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {0: np.zeros((size + 1, size + 1)), 1: np.zeros((size + 1, size + 1))}
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.column_stack([np.ones(len(rows)), np.vstack(rows["statistics"])])
                sums[int(label)] += x.T @ x
        for label, total in sums.items():
            if total[0, 0]:
                yield pd.DataFrame({"label": label, "cell": np.arange(total.size), "value": total.ravel()})

    rows = labelled.select(F.col(label_col).cast("int").alias("label"), "statistics").where("label in (0, 1)")
    cells = rows.mapInPandas(partial, "label int, cell int, value double").groupBy("label", "cell").agg(F.sum("value").alias("value"))
    totals = {0: np.zeros((size + 1) ** 2), 1: np.zeros((size + 1) ** 2)}
    for row in cells.collect():  # two matrices of a fixed size
        totals[row["label"]][row["cell"]] = row["value"]
    moments = {label: total.reshape(size + 1, size + 1) for label, total in totals.items()}
    return {label: (int(m[0, 0]), m[0, 1:], m[1:, 1:]) for label, m in moments.items()}


def train(labelled: DataFrame, label_col: str = "quality", shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | None:
    """Fit the discriminant to rows with ``statistics`` and a label of 0 or 1.

    Other labels are ignored.  Without rows of both classes there is no model.
    """
    sums = class_sums(labelled, label_col)
    if not all(n for n, _, _ in sums.values()):
        return None
    total = sum(n for n, _, _ in sums.values())
    overall = sum(s for _, s, _ in sums.values()) / total
    spread = np.maximum(sum(np.diag(p) for _, _, p in sums.values()) / total - overall ** 2, 1e-6)
    means, factors, log_determinants = [], [], []
    for label in (0, 1):
        n, added, products = sums[label]
        mean = added / n
        covariance = (products / n - np.outer(mean, mean)) / np.sqrt(np.outer(spread, spread))
        # Few rows say little about a covariance, so they are shrunk more.
        weight = shrinkage + (1 - shrinkage) * len(mean) / (len(mean) + n)
        target = max(np.trace(covariance) / len(mean), 1e-3) * np.eye(len(mean))
        lower = np.linalg.cholesky((1 - weight) * covariance + weight * target)
        means.append(mean)
        factors.append(np.linalg.inv(lower) / np.sqrt(spread))
        log_determinants.append(2 * np.log(np.diag(lower)).sum())
    offset = np.log(sums[1][0] / sums[0][0]) + (log_determinants[0] - log_determinants[1]) / 2
    return QuadraticDiscriminant(np.array(means), np.array(factors), float(offset))


def score(measured: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """Replace ``statistics`` by ``score``, the chance of class 1 (0.5 without a model)."""
    if model is None:
        return measured.withColumn("score", F.lit(0.5)).drop("statistics")

    @F.pandas_udf("double")
    def scores(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.vstack(rows)) if len(rows) else [], dtype="float64")

    return measured.withColumn("score", scores("statistics")).drop("statistics")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality") -> DataFrame:
    """The documents whose score is at least ``least``, by a model trained on ``labels``.

    Training needs only the statistics of the labelled documents.  Without a model, for want
    of labels of both classes, every document stays.
    """
    measured = write_and_read(with_statistics(docs.select(id_col, text_col), text_col), "statistics")
    model = train(measured.join(labels.select(id_col, label_col), id_col), label_col)
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.scores(rows) >= least, dtype=bool)

    return docs.where(good(whole_text(text_col).cast("binary")))
