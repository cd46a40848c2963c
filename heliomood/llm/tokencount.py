"""Token counts of the sections of a document, taken from one encoding of the whole document.

Encoding sections one by one changes their tokens, since a tokenizer merges
characters across their borders. Here the whole document is encoded once. Its
tokens' byte spans are then joined to the sections' intervals, and a token that
crosses a border goes to a section by one of these rules:

``first``  the section with its first byte,
``last``   the section with its last byte,
``most``   the section with most of its bytes, of equals the earliest,
``split``  every section it touches, in proportion to the bytes there.

Under each rule the sections' counts add up to the document's count.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.session import read_table

RULES = ("first", "last", "most", "split")
# How the byte-pair vocabularies split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space so long that matching it with PATTERN would overflow the stack.
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, the same one for texts that are not split, and each token's length in bytes."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    split, whole = (tiktoken.Encoding(os.path.basename(path), pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, "(?s).+"))
    return split, whole, sizes


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Ids of a text. PATTERN keeps a run of white space together, but for its last character if text follows; long runs are encoded so without it."""
    split, whole, _ = _encoding(ranks_path)
    found, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [split.encode_to_numpy(text[at:run.start()], disallowed_special=()), whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    return np.concatenate([*found, split.encode_to_numpy(text[at:], disallowed_special=())])


def line_starts(data: np.ndarray) -> np.ndarray:
    """First byte of every line of a text; a line break belongs to the line that it ends."""
    breaks = np.flatnonzero(data == 10) + 1
    return np.concatenate(([0], breaks[breaks < len(data)]))


def allocate(token_ends: np.ndarray, starts: np.ndarray, size: int, rule: str) -> np.ndarray:
    """Tokens per section. Tokens and sections both cover the bytes 0 to ``size`` without gaps.

    ``token_ends`` are the tokens' last bytes plus one, ``starts`` the sections' first bytes.
    """
    counts = np.zeros(len(starts))
    if not len(token_ends):
        return counts
    token_starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(starts, token_starts, "right") - 1
    last = np.searchsorted(starts, token_ends - 1, "right") - 1
    if rule == "last":
        return np.bincount(last, minlength=len(starts)).astype(float)
    inside = (first == last) | (rule == "first")
    counts += np.bincount(first[inside], minlength=len(starts))
    ends = np.append(starts[1:], size)
    for t in np.flatnonzero(~inside):
        touched = slice(first[t], last[t] + 1)
        held = np.minimum(ends[touched], token_ends[t]) - np.maximum(starts[touched], token_starts[t])
        if rule == "most":
            counts[first[t] + int(held.argmax())] += 1
        else:
            counts[touched] += held / held.sum()
    return counts


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "most",
                 sections: Callable[[np.ndarray], np.ndarray] = line_starts) -> DataFrame:
    """(id_col, section, start, end, tokens, crossing) for every section of every document.

    ``sections`` maps a text's UTF-8 bytes to the first bytes of its sections, 0
    first; by default the lines. start and end count characters, end excluded;
    crossing is 1 where a token spans the border at the section's start. Null and empty texts have one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = _encoding(ranks_path)[-1]
        for b in batches:
            for first in range(0, len(b), 512):
                found = []
                for doc, text in b.iloc[first:first + 512].itertuples(index=False):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    ends = np.cumsum(sizes[token_ids(text, ranks_path)]) if text else np.empty(0, np.int64)
                    starts = sections(data)
                    chars = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
                    places = chars[np.append(starts, len(data))]
                    found.append(pd.DataFrame({
                        "id": doc, "section": np.arange(len(starts)), "start": places[:-1], "end": places[1:],
                        "tokens": allocate(ends, starts, len(data), rule),
                        "crossing": (~np.isin(starts, ends) & (starts > 0)).astype(np.int64)}))
                yield pd.concat(found)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        count, f"id {kind}, section long, start long, end long, tokens double, crossing long").withColumnRenamed("id", id_col)


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, tables_dir, "documents"), path).withColumn("tokens", F.col("tokens").cast("long"))
