"""Ids and texts must be the SentencePiece library's own."""

import os
import random

import pytest
from corpus import documents, frame
from sentencepiece import SentencePieceProcessor

from reelhouse.llm import piece_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_whole_texts_come_back_as_the_library_gives_them(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    pick = random.Random(8)
    odd = ["".join(pick.choice(" ▁▁a the\n\t\r0語🎉é​<s>") for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    odd += [" ", "  ", "a ", " " * 5000, "x" * 20_000, ("two  words " * 30_000)]
    rows = [*documents(), *[(i + 1000, t, "en", None, 1, 1, "x", 1) for i, t in enumerate(odd)]]
    tokens = piece_tokens.encode_texts(frame(spark, rows), MODEL, decoded=True)
    want = [(r[0] or 0, tuple(library.encode(r[1] or ""))) for r in rows]
    texts = sorted((doc, library.decode(list(ids))) for doc, ids in want)
    got = tokens.collect()
    assert sorted((r.doc_id or 0, tuple(r.ids)) for r in got) == sorted(want)
    assert sorted((r.doc_id or 0, r.text) for r in got) == texts
    assert sorted((r.doc_id or 0, r.text) for r in piece_tokens.decode_ids(tokens, MODEL).collect()) == texts


def test_a_full_table_is_emptied_without_changing_results(monkeypatch):
    monkeypatch.setattr(piece_tokens, "TABLE_BYTES", 500)
    words = piece_tokens.MarkedWords(MODEL)
    for text in ["one two three", "two four  five", "one six", "", "two"]:
        assert words.encode([text, text]) == [piece_tokens.array("i", words.model.encode(text)).tobytes()] * 2
    assert len(words.ids.recent) < 7


def test_models_whose_pieces_cross_words_are_refused(monkeypatch):
    class Crossing(SentencePieceProcessor):
        def id_to_piece(self, i):
            return "of▁the" if i == 500 else super().id_to_piece(i)

    monkeypatch.setattr("sentencepiece.SentencePieceProcessor", Crossing)
    with pytest.raises(ValueError, match="cross words"):
        piece_tokens.MarkedWords(MODEL)


def test_an_empty_table_has_no_ids(spark):
    assert piece_tokens.decode_ids(piece_tokens.encode_texts(frame(spark, []), MODEL), MODEL).collect() == []
