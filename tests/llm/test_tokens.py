"""Token counts and SentencePiece ids against the tokenizer libraries themselves."""
import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import sentence_pieces, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b ", "a \n b", "a\n b", "\n\n b\n", "it's  we'll", "x<|endoftext|>y",
       "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "<|endo ftext|>", "▁a ▁ b▁", "a\x1c b \x1c", "a\x85 b　 c", "\x00 \x00",
       "<s> </s> <0x0A> <unk>", "日本語 テキスト", "🙂 🙂🏽", "é é", "a" * 5000, "ab " * 3000, " " * 3000, "� ﻿x"]


@pytest.fixture(scope="module")
def counter():
    with open(BYTE_BPE, encoding="utf-8") as file:
        return token_counts.TokenCounter(file.read())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_BPE)


@pytest.fixture(scope="module")
def words():
    return sentence_pieces.WordTable(sentence_pieces.read_model())


def check_pieces(table, text):
    marked = sentence_pieces.marked_words(text) if text else []
    table.learn([marked])
    written, ids = table.encode(marked)
    assert ids == table.processor.encode(text)
    assert written == ",".join(map(str, ids))


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(counter, tokenizer, words, text):
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    check_pieces(words, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'sa1.▁\xa0"), st.characters(exclude_categories=["Cs"]))))
def test_any_text(counter, tokenizer, words, text):
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    check_pieces(words, text)


def test_every_character(counter, tokenizer):
    """Spaces beside each character are cut where the tokenizer's own split cuts them."""
    characters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    for first in range(0, len(characters), 4096):
        text = "".join(f"a {c} {c}  {c}b" for c in characters[first:first + 4096])
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), hex(first)


def test_tables(spark):
    rows = [(1, "It's a  test", "x"), (2, None, "y"), (2, None, "y"), (3, "", None), (None, "a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = token_counts.count_tokens(docs, limit=3).orderBy("n_tokens", "doc_id").collect()
    assert [tuple(row) for row in counts] == [
        (2, 0, 0, False), (2, 0, 0, False), (3, 0, 0, False), (None, 3, 2, False), (1, 12, 5, True)]
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())
    texts = {1: "It's a  test", 2: "", 3: "", None: "a b"}
    result = sentence_pieces.encode_and_decode(docs, with_ids=True).collect()
    assert len(result) == 5
    for row in result:
        ids = processor.encode(texts[row.doc_id])
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), texts[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
    assert sentence_pieces.encode_and_decode(docs.limit(0)).count() == 0
