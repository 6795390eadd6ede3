"""Cutting a text into pieces that byte-level byte-pair tokenizers treat apart.

The tokenizers' own split never joins a space to the word before it, so a
text can be cut before every space that a visible character follows. The
pieces repeat often, which lets a task tokenize each distinct one once.
"""

from __future__ import annotations

import re

import regex

#: What byte-level tokenizers of this family split a text into: short endings, letters, digits, other marks, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BLANK_AFTER_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")


def cut(text: str) -> tuple[str, list[str]]:
    """The text up to its first cut, and the further pieces without their leading space."""
    if _BLANK_AFTER_SPACE.search(text):
        first, *rest = _CUT.split(text)
        return first, [piece[1:] for piece in rest]
    first, *rest = text.split(" ")
    return first, rest


def symbol_bytes() -> dict[str, int]:
    """The byte that each character in the tokenizer's file stands for.

    Visible Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}
