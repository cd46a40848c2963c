"""Splitting post texts into sentences and tokens.

A text is split on white space; from each chunk the characters `. , ; : ! ?
( )` and quote characters are cut off at both ends as one-character tokens,
except that emoticons, the irony mark `(!)` and links stay whole, and a
contraction such as `don't` becomes `do` + `n't`. Mentions and hashtags keep
their `@` and `#` (those are not cut characters). A sentence ends after each
token made only of `. ! ?`, or at an empty line.

These are small per-text helpers; the jobs apply them to whole columns in
Arrow batches (see ``heliomood.operators.sentiment`` and ``...text``).
"""

from __future__ import annotations

import re
from functools import lru_cache

# Emoticons and emoji the sentiment rules score, with their polarity.
# Matching ignores case, so `:D` also covers `:d`.
EMOTICON_POLARITY = {
    "<3": 1.0, "❤": 1.0, "😀": 1.0, "😂": 1.0, ":D": 1.0,
    ":p": 0.75,
    ":)": 0.5, ":-)": 0.5, "👍": 0.5,
    ";)": 0.25,
    ":-/": -0.25,
    ":(": -0.75, ":-(": -0.75, "😡": -0.75,
    ":'(": -1.0, "😢": -1.0,
}
EMOTICON_LOWER = {k.lower(): v for k, v in EMOTICON_POLARITY.items()}

# Characters cut off the start and end of a chunk as one-character tokens.
EDGE_PUNCTUATION = frozenset(".,;:!?()\"'“”‘’«»")
# The irony mark, kept as one token.
IRONY_MARK = "(!)"

_EMPTY_LINE = re.compile(r"\n[ \t\r\f\v]*\n")
_LINK = re.compile(r"(?i)^https?://")
_NT = re.compile(r"(?is)^(.+)(n't)$")
_ENDER = re.compile(r"^[.!?]+$")


def split_chunk(chunk: str) -> list[str]:
    """Tokens of one white-space-free chunk."""
    if chunk.lower() in EMOTICON_LOWER or chunk == IRONY_MARK or _LINK.match(chunk):
        return [chunk]
    if chunk.startswith(IRONY_MARK):
        return [IRONY_MARK, *split_chunk(chunk[len(IRONY_MARK):])]
    if chunk.endswith(IRONY_MARK):
        return [*split_chunk(chunk[:-len(IRONY_MARK)]), IRONY_MARK]
    i, j = 0, len(chunk)
    while i < j and chunk[i] in EDGE_PUNCTUATION:
        i += 1
    while j > i and chunk[j - 1] in EDGE_PUNCTUATION:
        j -= 1
    out = list(chunk[:i])
    core = chunk[i:j]
    if core:
        m = _NT.match(core)
        out.extend([m.group(1), m.group(2)] if m else [core])
    out.extend(chunk[j:])
    return out


@lru_cache(1 << 16)
def _marked_tokens(chunk: str) -> tuple[tuple[str, bool], ...]:
    """Tokens of one chunk, each with whether it ends a sentence; kept, since most words come again."""
    return tuple((tok, bool(_ENDER.match(tok))) for tok in split_chunk(chunk))


def sentence_tokens(text: str | None) -> list[tuple[int, str]]:
    """[(sentence, token)] of a text, sentences numbered from 0."""
    if text is None:
        return []
    out: list[tuple[int, str]] = []
    sent = 0
    after_end = False
    for bi, block in enumerate(_EMPTY_LINE.split(text)):
        first = True
        for chunk in block.split():
            for tok, is_end in _marked_tokens(chunk):
                if out and ((first and bi > 0) or after_end):
                    sent += 1
                first = False
                out.append((sent, tok))
                after_end = is_end
    return out


def tokens(text: str | None) -> list[str]:
    """Tokens of a text in order, case kept."""
    if text is None:
        return []
    out: list[str] = []
    for chunk in text.split():
        out.extend(split_chunk(chunk))
    return out
