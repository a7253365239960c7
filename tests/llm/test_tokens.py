"""Ids of texts from remembered pieces."""

import pytest

from blocksample.llm import tokens
from blocksample.llm.tokens import PieceEncoder, tokenizer_path

# Made up: white space of many kinds, marks that combine, letters that change with case.
TEXTS = ["", " ", "\n\n a\tb\r\nc", "́x ́y\ńz", "it 's it's\n's", "a\x1cb\x85c　d",
         "ΑΣ ΑΣ\nİ", "  12\n34 ,.\n..", " a"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name):
    encoder = PieceEncoder(tokenizer_path(name))
    assert encoder.encode(TEXTS) == encoder._whole(TEXTS)


def test_words_are_sent_once_whatever_white_space_parts_them(monkeypatch):
    encoder, sent = PieceEncoder(tokenizer_path("word_bpe_49k.json")), []
    segments = encoder._segments
    monkeypatch.setattr(encoder, "_segments", lambda new: sent.extend(new) or segments(new))
    encoder.encode(["red green", "green\nred\tgreen", "red\n\ngreen "])
    assert sorted(filter(None, sent)) == ["green", "red"]


def test_capitals_and_signs_at_the_end_need_no_new_look(monkeypatch):
    encoder, sent = PieceEncoder(tokenizer_path("word_bpe_49k.json")), []
    segments = encoder._segments
    monkeypatch.setattr(encoder, "_segments", lambda new: sent.extend(new) or segments(new))
    encoder.encode(["Red red. RED, Été", "red été, ÉTÉ. Red,"])
    assert sorted(filter(None, sent)) == [",", ".", "red", "été"]


@pytest.mark.parametrize("room", [3, 1_000_000])
def test_spellings_of_a_word_keep_their_ids(monkeypatch, room):
    monkeypatch.setattr(tokens, "MEMO_PIECES", room)
    encoder = PieceEncoder(tokenizer_path("word_bpe_49k.json"))
    # Made up: contractions, runs of signs, letters that compose or change with case, special tokens.
    texts = ["Don't DON'T dogs' dog's. rock'", "end... end.' end_ (end) end's,", "J̌ ǰ J̌. é. É, K Å.",
             "ΑΣ ας. ΣΑ, σα", "Ёлка ёлка! ЛЕС. лес", "İ. ẞ ß ÿ Ÿ ×. ÷", "a1 A1. 12. x≠ x≮",
             "<|endoftext|> endoftext|> A<|endoftext|>. <|ENDOFTEXT|>"]
    assert encoder.encode(texts) == encoder._whole(texts)
