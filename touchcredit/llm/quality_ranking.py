"""Document quality by pairwise ranking.

A Bradley-Terry model learns from preference pairs (a better text, a worse
text): the chance that the first wins is the logistic function of the
difference of their scores, and a score is a weighted sum of text features.
Every labelled text takes part, in several pairs; Spark forms the pairs and fits
the weights.  The threshold is a quantile of the scores of all labelled texts; scores are scaled to 0..1
so that it falls on ``CUT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.session import stored

#: The scaled score from which a text counts as good.
CUT = 0.7
#: Pairs that each text of the more frequent label is in; those of the other label are in at least as many.
PARTNERS = 4
#: Texts that are numbered together, and the strength of the penalty on the weights.
NUMBERED, PENALTY = 10_000, 1e-3
SYMBOLS = np.frombuffer(b"#*$%&|<>!{}[]=_~^\\", dtype=np.uint8)
FEATURES = ("symbols", "capitals", "digits", "line_ends", "stops", "log_words", "mean_word", "distinct_words",
            "distinct_sentences", "sentence_words")


def text_features(text: str | None) -> list[float]:
    """Figures of a whole text; all 0 for a null or blank one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum() + 1
    sentences = [s for s in raw.replace(b"\n", b".").split(b".") if s.strip()] or [raw]
    n, distinct = len(words), len(set(words))
    return [min(1.0, 5 * counts[SYMBOLS].sum() / len(raw)), counts[65:91].sum() / letters,
            counts[48:58].sum() / len(raw), min(1.0, counts[10] / n), min(1.0, counts[46] / n),
            np.log1p(n) / 10, min(3.0, (len(raw) / n) / 10), np.log1p(distinct) / np.log1p(n),
            len(set(sentences)) / len(sentences), min(3.0, n / len(sentences) / 20)]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the raw score at which a text is good."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        """What the weights multiply: the standardised features and their squares."""
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        return np.hstack([x, x * x])

    def raw_scores(self, features: np.ndarray) -> np.ndarray:
        return self.terms(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``CUT`` is the threshold."""
        z = self.raw_scores(features) - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def with_features(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, features, *keep) of every row."""
    rows = documents.select(id_column, documents[text_column].alias("_text"), *keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([text_features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), features, *batch.columns[2:]],
                                             names=[id_column, "features", *keep])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    more = "".join(f", `{c}` {kinds[c]}" for c in keep)
    return rows.mapInArrow(measure, f"`{id_column}` {kinds[id_column]}, features array<double>{more}")


def _from_features(rows: DataFrame, compute, name: str, kind: str) -> DataFrame:
    """The rows with a column ``name`` that ``compute`` gives for the matrix of their features."""
    arrow_kind = pa.float64() if kind == "double" else pa.list_(pa.float64())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array(batch.column("features").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
            yield batch.append_column(name, pa.array(list(compute(features)), arrow_kind))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(apply, f"{kinds}, {name} {kind}")


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows in a random but repeatable order, numbered from 0 on without a gap."""
    groups = max(1, rows.count() // NUMBERED)
    draw = F.xxhash64("features", "id")
    rows = rows.withColumn("draw", draw).withColumn("group", F.pmod("draw", F.lit(groups)))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("group").count().select("group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("draw")) - 1
    return rows.withColumn("place", place).join(starts, "group").select((F.col("start") + F.col("place")).alias("number"), "terms")


def preference_pairs(good: DataFrame, poor: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """(difference, number) of pairs of a good and a poor text that leave out no text: terms of the good less the poor one."""
    many, few, n_few = (good, poor, n_poor) if n_good >= n_poor else (poor, good, n_good)
    step = max(1, n_few // PARTNERS)
    partner: Column = F.explode(F.array(*[F.pmod(F.col("number") + F.lit(i * step), F.lit(n_few)) for i in range(PARTNERS)]))
    pairs = _numbered(many).select("number", F.col("terms").alias("one"), partner.alias("partner")) \
        .join(_numbered(few).select(F.col("number").alias("partner"), F.col("terms").alias("other")), "partner")
    first, second = ("one", "other") if n_good >= n_poor else ("other", "one")
    return pairs.select(F.zip_with(first, second, lambda x, y: x - y).alias("difference"), "number")


def fit_weights(pairs: DataFrame) -> np.ndarray:
    """Bradley-Terry weights: a logistic regression of who wins on the differences, every other pair turned round."""
    won = F.pmod("number", F.lit(2))
    turned = F.transform("difference", lambda x: x * (2 * won - 1))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=PENALTY, maxIter=100) \
        .fit(pairs.select(array_to_vector(turned).alias("features"), won.cast("double").alias("label")))
    return model.coefficients.toArray()


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", quantile: float | None = None) -> QualityModel:
    """Fit on all texts labelled 1 or 0.

    ``quantile`` is the share of texts to reject; by default it is that of label 0
    among the labelled texts.  Texts are measured before they meet their labels,
    so only their figures are shuffled.
    """
    labels = labels.select(id_column, F.col(label_column).cast("int").alias("label")).where(F.col(label_column).isin(0, 1))
    rows = stored(with_features(documents, id_column, text_column).join(labels, id_column)
                  .select(F.col(id_column).alias("id"), "label", "features"), "labelled-texts")
    figures = [f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(FEATURES))]
    total, n_good, *found = rows.agg(F.count(F.lit(1)), F.sum("label"), *figures).first()
    if not total:
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(2 * len(FEATURES)), 0.0)
    centre, spread = np.array(found, dtype=float).reshape(2, -1)
    model = QualityModel(centre, spread + 1e-6, np.zeros(2 * len(FEATURES)), 0.0)
    n_poor = total - n_good
    if not n_good or not n_poor:
        return model
    terms = stored(_from_features(rows, model.terms, "terms", "array<double>"), "quality-terms")
    pairs = preference_pairs(terms.where("label = 1"), terms.where("label = 0"), n_good, n_poor)
    model = QualityModel(model.centre, model.spread, fit_weights(stored(pairs, "preference-pairs")), 0.0)
    reached = int((n_poor / total if quantile is None else quantile) * total * (1 + 1e-9))
    # Halfway between the best text to reject and the worst to keep; exact up to a million texts, then to a millionth of them.
    places = [min(1.0, max(0.0, (reached + side) / total)) for side in (-0.5, 0.5)]
    ends = _from_features(rows, model.raw_scores, "raw", "double").agg(F.percentile_approx("raw", places, 1_000_000)).first()[0]
    return QualityModel(model.centre, model.spread, model.weights, float(np.mean(ends)))


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Quality of every whole text: (id, score, predicted, *keep).

    ``predicted`` is 1 from a score of ``CUT`` on.  Null and blank texts are
    scored as texts without any word; repeated rows are scored each.
    """
    rows = documents.select(id_column, documents[text_column].alias("_text"), *keep)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            scores = model.scores(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= CUT).astype(np.int32)), *batch.columns[2:]],
                names=[id_column, "score", "predicted", *keep])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    more = "".join(f", `{c}` {kinds[c]}" for c in keep)
    return rows.mapInArrow(judge, f"`{id_column}` {kinds[id_column]}, score double, predicted int{more}")
