"""Staging, validation and audit jobs against their reference SQL, plus laws."""

import pytest
from touchcredit.operators.quality import canonical_text


def test_canonical_text_laws():
    # Invented spellings of one source, with case, spacing and width variants.
    for raw in ["Searchly", "searchly ", "  SEARCHLY", "Ｓｅａｒｃｈｌｙ", "rentrée_été", "春のセール", "a \t b"]:
        c = canonical_text(raw)
        assert canonical_text(c) == c
        assert canonical_text(raw.upper()) == canonical_text(raw.lower())
        assert canonical_text("  " + raw + " ") == c
    assert canonical_text("a \t  b") == "a b"
    assert canonical_text(None) is None
