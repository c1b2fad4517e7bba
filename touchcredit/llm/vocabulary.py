"""Pieces of a public SentencePiece vocabulary, read once per Python process."""

from __future__ import annotations

from functools import lru_cache

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


@lru_cache(maxsize=2)
def read_pieces(path: str) -> tuple[str, ...]:
    """The text pieces of a vocabulary file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
