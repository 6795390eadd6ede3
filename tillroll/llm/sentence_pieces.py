"""SentencePiece encoding and decoding with a table of distinct words.

The model marks white space with a character of its own, and none of its
pieces reaches from a word into the mark of the next. So a text can be cut
before every run of marks, each distinct marked word is segmented once per
worker, and a text's ids are its words' ids joined by position. The result is
the library's, id for id; a model with a piece that crosses a mark is refused.

Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.arrow import map_texts

MARK = "▁"
#: Distinct words a worker remembers before it starts anew.
REMEMBERED = 350_000
_MARKED_WORD = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """The words of a text that isn't empty, each without the first of the spaces before it."""
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _MARKED_WORD.findall(" " + text)]
    return text.split(" ")


class WordTable:
    """Ids of marked words, as decimal text and as packed integers."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if crossing := next((piece for piece in pieces if re.search(f"[^{MARK}]{MARK}", piece)), None):
            raise ValueError(f"the piece {crossing!r} crosses a white space mark")
        self.written: dict[str, str] = {}
        self.packed: dict[str, bytes] = {}

    def _add(self, ids: list[int], word: str) -> None:
        self.written[word] = ",".join(map(str, ids))
        self.packed[word] = np.array(ids, dtype=np.int32).tobytes()

    def learn(self, texts: list[list[str]]) -> None:
        """Segment the words that the table lacks."""
        if len(self.written) > REMEMBERED:
            self.written.clear()
            self.packed.clear()
        new = list({word for words in texts for word in words if word not in self.written})
        for ids, word in zip(self.processor.encode(new, num_threads=1), new):
            self._add(ids, word)
        self._add([self.processor.piece_to_id(MARK)], "")  # a lone mark; the library has no ids for an empty text

    def encode(self, words: list[str]) -> tuple[str, list[int]]:
        """The ids of a text as decimals joined by commas, and as numbers."""
        packed = b"".join(map(self.packed.__getitem__, words))
        return ",".join(map(self.written.__getitem__, words)), np.frombuffer(packed, dtype=np.int32).tolist()


@lru_cache(maxsize=2)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def read_model(model: str | None = None) -> bytes:
    """The model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: str | None = None, with_ids: bool = False,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: number of ids, digest of the ids and digest of the text decoded from them.

    The digests are lower-case hex SHA-256: of the decimal ids joined by
    commas, and of the decoded UTF-8 text. ``with_ids`` adds the ids
    themselves (``ids``) and the decoded text (``decoded``).
    """
    content = read_model(model)

    def kernel(texts: list[bytes | None]) -> list:
        table = _table(content)
        words = [marked_words(text.decode("utf-8", "replace")) if text else [] for text in texts]
        table.learn(words)
        counts, digests, decoded_digests, all_ids, all_decoded = [], [], [], [], []
        for text in words:
            written, ids = table.encode(text)
            decoded = table.processor.decode(ids) if ids else ""
            counts.append(len(ids))
            digests.append(hashlib.sha256(written.encode()).hexdigest())
            decoded_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            if with_ids:
                all_ids.append(ids)
                all_decoded.append(decoded)
        return [counts, digests, decoded_digests, *([all_ids, all_decoded] if with_ids else [])]

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, kernel, fields + (", ids array<int>, decoded string" if with_ids else ""),
                     id_column, text_column)
