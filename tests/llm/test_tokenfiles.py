import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliomood.llm import tokenfiles, wordwise
from heliomood.session import scratch_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up odd texts: runs of white space, signs of many kinds, and a special token's string.
SIGNS = ["a", " ", "  ", "\n", "\t", "don't", "'s", "é", "漢字", "😀", "12", "3.5", "...", "<|endoftext|>", "\xa0", "\x1c", "x", "The", "²", "　", "!!"]


def odd_texts(count):
    rnd = random.Random(4)
    return ["".join(rnd.choice(SIGNS) for _ in range(rnd.randint(0, 12))) for _ in range(count)]


def test_words_encode_as_whole_texts_do():
    texts = odd_texts(3000)
    whole = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    assert tokenfiles.encoded(texts, PATH) == [wordwise.id_bytes(e.ids + [2]) for e in whole]


@pytest.mark.parametrize("counts,longest", [([5, 9, 12, 13, 16, 45], 16), ([1, 1, 2, 3, 5, 8, 13, 21, 34], 4), ([0, 7, 0], 16), ([3, 3], 1), ([1] * 9, 2)])
def test_code_lengths_are_the_shortest_within_the_limit(counts, longest):
    got = tokenfiles.code_lengths(np.array(counts), longest).astype(int)
    used = [(c, n) for c, n in zip(counts, got) if c]
    assert all(n > 0 for _, n in used) and sum(2.0 ** -n for _, n in used) <= 1
    longest = max(longest, (len(used) - 1).bit_length())
    assert max(n for _, n in used) <= longest

    # All ways to give each count, from the largest down, a length that doesn't fall, within Kraft's sum.
    ordered = sorted((c for c, _ in used), reverse=True)

    def best(i, least, room):
        if i == len(ordered):
            return 0
        return min((ordered[i] * n + best(i + 1, n, room - 2.0 ** -n) for n in range(least, longest + 1) if room >= 2.0 ** -n), default=float("inf"))
    assert sum(c * n for c, n in used) == best(0, 1, 1.0)


def test_files_give_back_all_documents_in_order(spark, monkeypatch):
    texts = odd_texts(300) + [None, "", "word " * 5000]
    rows = [(None if i == 7 else i * 3 % 301, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    tokens = tokenfiles.tokenized(docs, PATH)
    files = tokenfiles.write_token_files(tokens, scratch_path(spark, "ids"))
    got = sorted(tokenfiles.read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(PATH)
    expected = {}
    for i, t, _ in rows:
        expected.setdefault(i, []).append(wordwise.id_bytes(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]))
    assert [-1 if r.id is None else r.id for r in got] == sorted(-1 if i is None else i for i, _, _ in rows)
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        expected[r.id].remove(bytes(r.ids))
        at += r.n_tokens
    file = tokenfiles.TokenFile(files.first().path)
    whole = file.ids(0, file.total)
    for start, end in ((0, 1), (255, 257), (256, 512), (700, 1900), (file.total - 1, file.total), (5, 5)):
        assert file.ids(start, end).tolist() == whole[start:end].tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = tokenfiles.write_token_files(tokenfiles.tokenized(docs, PATH), scratch_path(spark, "ids"))
    assert tokenfiles.read_token_files(files).count() == 0


def test_long_streams_cross_segments(monkeypatch):
    rnd = np.random.default_rng(1)
    ids = np.minimum(rnd.geometric(0.01, 3 * tokenfiles.BLOCK * 7 + 11), 900).astype("<u4")
    code = tokenfiles.Code(tokenfiles.code_lengths(np.bincount(ids)))
    data, offsets = code.packed(ids)
    assert zlib.crc32(code.unpacked(data, offsets)[:len(ids)].astype("<u4").tobytes()) == zlib.crc32(ids.tobytes())
