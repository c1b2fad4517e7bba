"""Language identification with piece models that sum over all segmentations.

Each language has one probability per piece of a fixed public vocabulary.  The
probability of a word is the sum, over every way to cut it into pieces, of the
product of their probabilities; a forward pass computes it without listing the
cuts.  Expectation maximisation learns the probabilities from labelled texts.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchcredit.llm.common import WordCache, bounded_sample, kept_in_process
from touchcredit.llm.vocabulary import WORD_START, read_pieces

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of a longer word are scored in runs of this length.
LONGEST_WORD = 64
#: Sums below the first number are formed again with each letter's share times the second.
LEAST_SUM, GAIN = 1e-250, 2.0 ** 14


def letter_words(text: str) -> list[str]:
    """Lower-case runs of letters, each with the word-start mark."""
    return [WORD_START + run[i:i + LONGEST_WORD] for run in LETTERS.findall(text.lower())
            for i in range(0, len(run), LONGEST_WORD)]


def _spans(word: str, known: dict, longest: int) -> list[tuple[int, int, str]]:
    """Places where a piece fits, by start; a character of no piece stands for itself."""
    found = []
    for i in range(len(word)):
        found.append((i, i + 1, word[i]))
        for j in range(i + 2, min(len(word), i + longest) + 1):
            if word[i:j] in known:
                found.append((i, j, word[i:j]))
    return found


def fit_pieces(words: Counter, pieces: Iterable[str], rounds: int = 3, smoothing: float = 0.1) -> dict[str, float]:
    """Piece probabilities of one language by expectation maximisation over its words."""
    pieces = dict.fromkeys(pieces)
    longest = max(map(len, pieces))
    cuts = [(len(w), n, _spans(w, pieces, longest)) for w, n in words.items()]
    floor = 1 / len(pieces)
    probability: dict[str, float] = {}
    for _ in range(rounds):
        expected: Counter = Counter()
        for length, times, spans in cuts:
            weights = [probability.get(p, floor) for _, _, p in spans]
            before, after = [1.0] + [0.0] * length, [0.0] * length + [1.0]
            for (i, j, _), w in zip(spans, weights):
                before[j] += before[i] * w
            for (i, j, _), w in zip(reversed(spans), reversed(weights)):
                after[i] += after[j] * w
            if before[length] > 0:
                for (i, j, p), w in zip(spans, weights):
                    expected[p] += times * before[i] * w * after[j] / before[length]
        total = sum(expected.values()) + smoothing * len(pieces)
        floor = smoothing / total
        probability = {p: (n + smoothing) / total for p, n in expected.items()}
    return probability | {"": floor}


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language; ``pieces`` maps a piece to one value per language."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]
    floor: tuple[float, ...]
    #: Beginnings of pieces; a stretch that is none of them starts no piece.
    beginnings: frozenset[str]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_log_likelihoods(self, word: str) -> np.ndarray:
        """log P(word) per language, summed over all segmentations."""
        sums = self._forward(word, self.pieces, self.floor)
        if min(sums) > LEAST_SUM:
            return np.array([math.log(s) for s in sums])
        # Too small for a float: count every letter GAIN times as likely, and take that back in the logarithm.
        stretches = {word[i:j] for i in range(len(word)) for j in range(i + 1, len(word) + 1)} & self.pieces.keys()
        raised = {s: tuple(p * GAIN ** len(s) for p in self.pieces[s]) for s in stretches}
        sums = self._forward(word, raised, tuple(p * GAIN for p in self.floor))
        return np.array([math.log(max(s, 1e-300)) for s in sums]) - len(word) * math.log(GAIN)

    def _forward(self, word: str, pieces: dict[str, tuple[float, ...]], floor: tuple[float, ...]) -> list[float]:
        beginnings, size = self.beginnings, len(word)
        sums: list[list[float] | None] = [[1.0] * len(floor)] + [None] * size
        for i in range(size):
            here = sums[i]
            for j in range(i + 1, size + 1):
                stretch = word[i:j]
                chances = pieces.get(stretch)
                if chances is None and j == i + 1:
                    chances = floor
                if chances is not None:
                    so_far = sums[j]
                    sums[j] = [h * p for h, p in zip(here, chances)] if so_far is None \
                        else [s + h * p for s, h, p in zip(so_far, here, chances)]
                if stretch not in beginnings:
                    break
        return sums[size]


def train_language_model(texts: Iterable[tuple[str, str]], pieces: Iterable[str]) -> LanguageModel:
    """Fit one piece model per language from (language, text) pairs."""
    words: dict[str, Counter] = {}
    for language, text in texts:
        words.setdefault(language, Counter()).update(letter_words(text))
    fitted = {language: fit_pieces(words[language], pieces) for language in sorted(words) if words[language]}
    used = {p for table in fitted.values() for p in table if p}
    return LanguageModel(list(fitted), {p: tuple(t.get(p, t[""]) for t in fitted.values()) for p in used},
                         tuple(t[""] for t in fitted.values()), frozenset(p[:i] for p in used for i in range(1, len(p))))


def learn_languages(labelled: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", per_language: int = 250) -> LanguageModel:
    """Train on at most about ``per_language`` labelled texts of each language."""
    rows = labelled.select(id_column, text_column, language_column).where(labelled[text_column].isNotNull())
    sample = bounded_sample(rows, language_column, id_column, per_language).collect()
    return train_language_model([(r[2], r[1]) for r in sample], read_pieces(vocabulary))


class _Scorer:
    """Sums word scores of a text and remembers those of recent words, as packed 32-bit numbers."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = WordCache(self._score, 400_000)

    def _score(self, token: str) -> bytes:
        """Scores of a token as it stands in a text, or of a word that starts with the mark; all 0 without letters."""
        if token.startswith(WORD_START):
            return self.model.word_log_likelihoods(token).astype(np.float32).tobytes()
        words = [self.scores[word] for word in letter_words(token)]
        return words[0] if len(words) == 1 else self._sum(words).astype(np.float32).tobytes()

    def _sum(self, scores: list[bytes]) -> np.ndarray:
        table = np.frombuffer(b"".join(scores), dtype=np.float32)
        return table.reshape(-1, len(self.model.languages)).sum(axis=0, dtype=np.float64)

    def __call__(self, text: str | None) -> tuple[str, float]:
        if not self.model.languages or not text:
            return UNDETERMINED, 0.0
        totals = self._sum(list(map(self.scores.__getitem__, text.replace(WORD_START, " ").split())))
        if not totals.any():
            return UNDETERMINED, 0.0
        best = int(totals.argmax())
        return self.model.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Most likely language of every text and its posterior: (id, lang_pred, score, *keep).

    A null text, or one without a letter, gives ``und`` with score 0.  Repeated
    rows are judged each; ``keep`` names further columns to carry along.
    """
    # The model has a few thousand pieces per language and goes to the tasks with the function.
    # A text that is carried along is sent once.
    rows = documents.select(id_column, *keep, *([] if text_column in keep else [documents[text_column].alias("_text")]))
    at = 1 + (keep.index(text_column) if text_column in keep else len(keep))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = kept_in_process(("languages", model.name), lambda: _Scorer(model))
        for batch in batches:
            found = [score(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), *batch.columns[1:1 + len(keep)]],
                names=[id_column, "lang_pred", "score", *keep])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    more = "".join(f", `{c}` {kinds[c]}" for c in keep)
    return rows.mapInArrow(identify, f"`{id_column}` {kinds[id_column]}, lang_pred string, score double{more}")
