"""Counting a text's tokens without making them.

Byte-pair encoding starts from a word's bytes and joins the adjacent pair of
lowest rank until no pair has a rank. Each join removes one token, so the count
is the number of bytes less the number of joins. The pairs of a word lie in a
heap and its parts in a linked list: a word of n bytes takes n log n steps,
however long it is.

Null and empty texts have no tokens. Special tokens that stand in a text count
as one each.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from tillroll.llm.arrow import map_texts
from tillroll.llm.pretokens import WORDS, cut, symbol_bytes

#: Distinct pieces and words a worker remembers before it starts anew.
REMEMBERED = 2_000_000


def count_parts(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Tokens of one word, given as one character per byte."""
    size = len(word)
    parts: list[str | None] = list(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, i) for i, pair in enumerate(zip(word, word[1:])) if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    count = size
    while heap:
        rank, left = heappop(heap)
        right = after[left]
        if parts[left] is None or right >= size or ranks.get((parts[left], parts[right])) != rank:
            continue  # one of the two has been joined to another part meanwhile
        parts[left] += parts[right]
        parts[right] = None
        count -= 1
        after[left] = following = after[right]
        if following < size:
            before[following] = left
            if (rank := ranks.get((parts[left], parts[following]))) is not None:
                heappush(heap, (rank, left))
        if (previous := before[left]) >= 0 and (rank := ranks.get((parts[previous], parts[left]))) is not None:
            heappush(heap, (rank, previous))
    return count


class PieceCounts(dict):
    """Token counts of pieces, each counted when it is first asked for."""

    def __init__(self, prefix: str, words: dict[str, int], ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.prefix, self.words, self.ranks = prefix, words, ranks

    def __missing__(self, piece: str) -> int:
        total = 0
        for word in WORDS.findall(self.prefix + piece):
            if (count := self.words.get(word)) is None:
                count = self.words[word] = count_parts(word.encode().decode("latin-1"), self.ranks)
            total += count
        self[piece] = total
        return total


class TokenCounter:
    """Counts tokens as the tokenizer in ``definition`` (the JSON of its file) would give them."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"])
        letters = str.maketrans({symbol: chr(byte) for symbol, byte in symbol_bytes().items()})
        ranks = {(left.translate(letters), right.translate(letters)): rank for rank, (left, right) in enumerate(pairs)}
        self.specials = [token["content"] for token in model["added_tokens"]]
        self.words: dict[str, int] = {}
        self.first, self.spaced = PieceCounts("", self.words, ranks), PieceCounts(" ", self.words, ranks)

    def count(self, text: str, special: int = 0) -> int:
        if special < len(self.specials):
            if self.specials[special] not in text:
                return self.count(text, special + 1)
            parts = text.split(self.specials[special])
            return len(parts) - 1 + sum(self.count(part, special + 1) for part in parts)
        if not text:
            return 0
        first, rest = cut(text)
        if len(self.spaced) + len(self.first) + len(self.words) > REMEMBERED:
            for remembered in (self.spaced, self.first, self.words):
                remembered.clear()
        return (self.first[first] if first else 0) + sum(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer`` is the JSON file of a byte-level byte-pair tokenizer, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def kernel(texts: list[bytes | None]) -> list:
        counter = _counter(definition)
        sizes = [len(text or b"") for text in texts]
        counts = [counter.count((text or b"").decode("utf-8", "replace")) for text in texts]
        return [sizes, counts, [count > limit for count in counts]]

    return map_texts(docs, kernel, "n_bytes long, n_tokens long, over_limit boolean", id_column, text_column)
