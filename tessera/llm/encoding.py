"""Token ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import json
import sys
from array import array

import regex
from tokenizers import Tokenizer

CACHED_WORDS = 1_200_000


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Pieces(dict):
    """The ids of word pieces, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenize, self.letters = tokenizer.model.tokenize, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        text = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(
            self.letters)
        found = self[piece] = _packed([t.id for t in self.tokenize(text)])
        return found


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that words never influence each other.

    New words of a text go through the tokenizer's own normalizer and split
    pattern together, a space apart, and its model, then are remembered; all
    words of the text are looked up and joined. New words are encoded one by one
    if any of them holds other white space or one of the tokenizer's special
    tokens; words with these go through the whole tokenizer. Results equal ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(f"{pattern}| ")
        special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)"
        self.special, self.apart = regex.compile(special), regex.compile(rf"{special}|[^\S ]")
        self.words: dict[bytes, bytes] = {}
        self.pieces = _Pieces(self.tokenizer)

    def _learn(self, words: list[bytes]) -> None:
        text = b" ".join(words).decode()
        if self.apart.search(text):
            for word in words:
                self.words[word] = self._word(word.decode())
            return
        text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        at, ids, pieces = 0, [], self.pieces
        for piece in self.split.findall(text):
            if piece == " ":
                self.words[words[at]] = b"".join(ids)
                at, ids = at + 1, []
            else:
                ids.append(pieces[piece])
        self.words[words[at]] = b"".join(ids)

    def _word(self, word: str) -> bytes:
        if self.special.search(word):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join(self.pieces[p] for p in self.split.findall(self.tokenizer.normalizer.normalize_str(word)) if p != " ")

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if len(self.words) + len(self.pieces) > CACHED_WORDS:
            self.words.clear()
            self.pieces.clear()
        words = (text or "").encode().split()
        new = set(words).difference(self.words)
        for some in ([w for w in new if w.isascii()], [w for w in new if not w.isascii()]):
            if some:
                self._learn(some)
        return b"".join(map(self.words.__getitem__, words))
