"""Encoding of texts word by word, for tokenizers that never join characters across certain places.

A corpus repeats its words, so encoding each distinct word once saves most of a
tokenizer's work. A new word is put together from parts (its letters, the signs
after them), which recur far more often than whole words. Every Python worker
remembers words and parts, up to a bound.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from typing import Any

from tokenizers import Tokenizer, pre_tokenizers

# Letters whose case and composition are plain; words with others are encoded whole.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Signs that end words and never join with letters.
SIGNS = ".,;:!?%$)"
# Most words and most parts remembered by a Python worker.
REMEMBERED = 800_000
# White space after a blank: a tokenizer may join the two.
_RUN, _SINGLE = re.compile(r" \s"), re.compile(r"(?<=\S) (?=\S)")
_PART = re.compile(f" ?[{LETTERS}]+| ?[^{LETTERS}]+")


class Remembered:
    """Values of words, joined from the values of their parts."""

    def __init__(self, parts: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[Any]],
                 join: Callable[[list[Any]], Any], most: int = REMEMBERED):
        self.parts, self.encode, self.join, self.most = parts, encode, join, most
        self.of_words, self.of_parts = {}, {}

    def known(self, texts: list[list[str]]) -> dict[str, Any]:
        """The values of all words of ``texts`` (and of others seen before)."""
        used = set().union(*texts)
        new = used.difference(self.of_words)
        if len(self.of_words) + len(new) > self.most:
            self.of_words.clear()
            new = used
        split = [*map(self.parts, new)]
        parts = {p for s in split for p in s}
        fresh = parts.difference(self.of_parts)
        if len(self.of_parts) + len(fresh) > self.most:
            self.of_parts.clear()
            fresh = parts
        fresh = list(fresh)
        self.of_parts.update(zip(fresh, self.encode(fresh)))
        get, join = self.of_parts.__getitem__, self.join
        self.of_words.update(zip(new, [get(s[0]) if len(s) == 1 else join([*map(get, s)]) for s in split]))
        return self.of_words


def spaced_words(text: str) -> list[str]:
    """Cut ``text`` at its single blanks, which are left out; blanks next to other white space stay inside a word."""
    return _SINGLE.split(text) if _RUN.search(text) else text.split(" ")


def safe_parts(special: Iterable[str] = (), before: str = "") -> Callable[[str], list[str]]:
    """A function that puts ``before`` in front of a word and cuts it between letters and other signs.

    Byte-pair vocabularies of words never join the two. Words with apostrophes,
    runs of white space, unusual signs or one of the ``special`` strings stay whole.
    """
    unsafe = re.compile("|".join([r"'", r"\s\s", rf"[^\n -~{LETTERS}]", *map(re.escape, special)]))

    def parts(word: str) -> list[str]:
        letters = word.rstrip(SIGNS)
        if letters.isalpha():
            return [before + letters] if len(letters) == len(word) else [before + letters, word[len(letters):]]
        word = before + word
        return [word] if unsafe.search(word) else _PART.findall(word) or [word]
    return parts


def opened(path: str) -> Tokenizer:
    """The tokenizer of a file; Spark's tasks already use all cores, so it runs on one."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit numbers, little-endian as all of Spark's platforms are."""
    return array("I", ids).tobytes()


def byte_level_encoder(tokenizer: Tokenizer, lower: bool = False) -> Callable[[list[str]], list[bytes]]:
    """Encode parts of words into id bytes.

    Plain letters, with or without a blank before them, need no other step than
    the tokenizer's merges (and lower case, if it has that); other parts go through all of its steps.
    """
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    table = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if re.match(f"[ {LETTERS}]", c)})
    plain, tokenize = re.compile(f" ?[{LETTERS}]+").fullmatch, tokenizer.model.tokenize

    def encode(parts: list[str]) -> list[bytes]:
        other = [p for p in parts if not plain(p)]
        found = dict(zip(other, (id_bytes(e.ids) for e in tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        mapped = "\n".join("" if p in found else p for p in parts)
        mapped = (mapped.lower() if lower else mapped).translate(table).split("\n")
        return [id_bytes([t.id for t in tokenize(m)]) if m else found[p] for p, m in zip(parts, mapped)]
    return encode
