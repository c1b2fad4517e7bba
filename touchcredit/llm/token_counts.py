"""Token counts by greedy longest match, in one step per character.

The vocabulary is a trie whose nodes also say what to do when no child fits:
how many pieces are complete by then (``popped``) and at which node the rest of
the word goes on (``failure``).  Both are computed once per vocabulary, so a
word's number of pieces is found without building any piece and without ever
reading a character twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from touchcredit.llm.common import WordCache, kept_in_process
from touchcredit.llm.vocabulary import WORD_START, read_pieces


class PieceCounter:
    """Counts the pieces of a word under greedy longest match.

    A character that no piece continues with counts as its UTF-8 bytes, as
    byte fallback does.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = set(pieces)
        alphabet = {c for piece in pieces for c in piece}
        weights = {piece: 1 for piece in pieces}
        weights.update({c: len(c.encode("utf-8", "surrogatepass")) for c in alphabet - pieces})
        self.children: list[dict[str, int]] = [{}]
        ends = {}
        for piece, weight in weights.items():
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            ends[node] = weight
        self.popped = [0] * len(self.children)
        self.failure = [-1] * len(self.children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.children[parent].items():
                waiting.append(node)
                if node in ends:
                    self.popped[node], self.failure[node] = ends[node], 0
                    continue
                count, at = self.popped[parent], self.failure[parent]
                while c not in self.children[at]:
                    count, at = count + self.popped[at], self.failure[at]
                self.popped[node], self.failure[node] = count, self.children[at][c]

    def count(self, word: str) -> int:
        children, popped, failure = self.children, self.popped, self.failure
        total, node = 0, 0
        for c in WORD_START + word:
            while c not in children[node] and node:
                total, node = total + popped[node], failure[node]
            if c in children[node]:
                node = children[node][c]
            else:
                total += len(c.encode("utf-8", "surrogatepass"))
        while node:
            total, node = total + popped[node], failure[node]
        return total


def _word_lengths(vocabulary: str) -> WordCache:
    return kept_in_process(("piece counts", vocabulary), lambda: WordCache(PieceCounter(read_pieces(vocabulary)).count))


def count_tokens(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Words and tokens of every text: (id, n_words, n_tokens).

    Words are what white space separates.  A null or blank text has 0 words and
    0 tokens; repeated rows are counted each; other columns are ignored.
    """
    rows = documents.select(documents[id_column], documents[text_column].alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _word_lengths(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(lengths.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=[id_column, "n_words", "n_tokens"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_words long, n_tokens long")
