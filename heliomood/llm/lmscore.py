"""Log-likelihood of whole documents under language models learned from the corpus.

Two models score each document: single words by their frequency, and a gated
recurrent network (see ``gated``) that predicts each word from all before it.

Word counts cover all training documents and stay a table. Its most frequent
words, a bounded number, go to every task; the other words of a document are
joined with the table. The network knows the most frequent words of all. Any
other word counts there as one "rare" word, times the word's frequency among
the rare ones, so that both models share out probability over the same words.

The network learns from every training document once. Each round deals its part
of them to shards that grow in number with the corpus. Every shard trains from the
same weights; the mean of the results starts the next round.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.llm import gated
from heliomood.session import read_table, stored

# Ends every text and counts as a word; no word has white space in it.
END = "\n"
# Words known to the network (with the one for all rare words), and most words sent to every task.
NETWORK_WORDS, TABLE_WORDS = 4096, 1 << 18
# The network trains in ROUNDS parts, each in shards of about SHARD_WORDS words.
ROUNDS, SHARD_WORDS = 3, 2_000_000
# Most lanes of a shard, and the words of a lane, which give small shards too enough steps to learn.
MOST_LANES, LANE_WORDS = 128, 16_000
# Different words counted in a task before they are passed on, documents scored side by side, weights averaged at a time.
COUNTED_WORDS, DOCS_AT_A_TIME, PIECE = 300_000, 2048, 16_384
RARE = 0


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the column ``text`` of all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        passed_on = lambda: pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})
        for b in batches:
            for text in b["text"]:
                seen.update((text or "").encode().lower().split())
                seen[END.encode()] += 1
                if len(seen) > COUNTED_WORDS:
                    yield passed_on()
                    seen.clear()
        if seen:
            yield passed_on()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTable:
    """The most frequent words with their numbers and log-probabilities, built once per task from a broadcast."""

    def __init__(self, words: list[str], counts: np.ndarray, total: int, distinct: int, network_words: int):
        self.total, self.distinct = total, distinct
        known = min(len(words), network_words - 1)
        self.rare_total, self.rare_distinct = total - int(counts[:known].sum()), distinct - known
        self.number = {w.encode(): i for i, w in enumerate(words)}
        # One place more, found by number -1, for words that are not in the table.
        self.base = np.append(np.log10((counts + 1) / (total + distinct + 1)), 0.0)
        rare = np.log10((counts + 1) / (self.rare_total + self.rare_distinct + 1))
        self.rare = np.append(np.where(np.arange(len(words)) < known, 0.0, rare), 0.0)
        self.network = np.append(np.where(np.arange(len(words)) < known, np.arange(len(words)) + 1, RARE), RARE).astype(np.int32)
        size = math.ceil((known + 1) / gated.CLASS_SIZE) * gated.CLASS_SIZE
        self.frequencies = np.zeros(size)
        self.frequencies[:known + 1] = [self.rare_total, *counts[:known]]

    def numbers(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Numbers of a text's words (-1 for those not in the table) and the words."""
        words = (text or "").encode().lower().split()
        words.append(END.encode())
        get = self.number.get
        return np.array([get(w, -1) for w in words], np.int64), words


_TABLES: dict[str, WordTable] = {}


def _table(sent: Broadcast) -> WordTable:
    if sent.value[0] not in _TABLES:
        _TABLES.clear()
        _TABLES[sent.value[0]] = WordTable(*sent.value[1:])
    return _TABLES[sent.value[0]]


def _sent_table(counts: DataFrame) -> Broadcast:
    """Broadcast the words that are at least as frequent as the rarest level that fits into TABLE_WORDS."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    levels = counts.groupBy(F.floor(F.log2("n") * 8).alias("level")).agg(
        F.min("n").alias("least"), F.count(F.lit(1)).alias("words")).orderBy(F.col("level").desc()).collect()
    least, room = None, TABLE_WORDS
    for level in levels:
        room -= level["words"]
        if room < 0:
            break
        least = level["least"]
    rows = sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word)) if least else []
    key = uuid.uuid4().hex
    return counts.sparkSession.sparkContext.broadcast(
        (key, [r.word for r in rows], np.array([r.n for r in rows], np.int64), total, distinct, NETWORK_WORDS))


def _flat(w: gated.Weights) -> np.ndarray:
    return np.concatenate([v.ravel() for v in w.values()])


def _shaped(flat: np.ndarray, like: gated.Weights) -> gated.Weights:
    cuts = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), np.split(flat, cuts))}


def _mean_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word-weighted mean of each piece of the weights over all shards."""
    sums, weights = {}, Counter()
    for b in batches:
        for r in b.itertuples(index=False):
            sums[r.piece] = sums.get(r.piece, 0) + r.words * np.frombuffer(r.part, np.float32).astype(np.float64)
            weights[r.piece] += r.words
    yield pd.DataFrame({"piece": list(sums), "part": [(s / weights[p]).astype(np.float32).tobytes() for p, s in sums.items()]})


def fit_network(docs: DataFrame, sent: Broadcast, id_col: str) -> gated.Weights:
    """Train the network on all ``docs``; a hash of their id picks each one's round."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(sent)
        for b in batches:
            ids = [table.network[table.numbers(t)[0]] for t in b["text"]]
            yield pd.DataFrame({"part": b["part"], "words": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]})

    part = F.pmod(F.xxhash64(id_col), F.lit(ROUNDS))
    encoded = stored(docs.select(part.alias("part"), "text").mapInPandas(
        encode, "part long, words long, ids binary"), "network_texts", compression="zstd")
    w = gated.initial(WordTable(*sent.value[1:]).frequencies)
    sizes = {r.part: r.words for r in encoded.groupBy("part").agg(F.sum("words").alias("words")).collect()}

    def trained(start: gated.Weights):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            texts = [np.frombuffer(i, np.int32) for b in batches for i in b["ids"]]
            if texts:
                count = min(MOST_LANES, max(1, sum(map(len, texts)) // LANE_WORDS))
                flat = _flat(gated.train(start, texts, count))
                parts = [flat[i:i + PIECE].tobytes() for i in range(0, len(flat), PIECE)]
                yield pd.DataFrame({"piece": range(len(parts)), "words": sum(map(len, texts)), "part": parts})
        return run

    for number, words in sorted(sizes.items()):
        shards = encoded.where(F.col("part") == number).select("ids").repartition(math.ceil(words / SHARD_WORDS))
        found = shards.mapInPandas(trained(w), "piece int, words long, part binary").repartition("piece").mapInPandas(
            _mean_weights, "piece int, part binary").collect()
        w = _shaped(np.concatenate([np.frombuffer(r.part, np.float32) for r in sorted(found)]), w)
    return w


def log_likelihoods(docs: DataFrame, training: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Score the column ``text`` of ``docs`` with models learned from that of ``training``.

    Returns id_col, n_tokens (words and the end), n_known (those that occur in
    training), train_tokens, base_score and score: log10 of the text's
    probability by word frequencies, with one added to every count and one
    place kept for unseen words, and by the network. Null texts count as empty.
    Ids must be unique. Without training texts both scores are still defined.
    """
    counts = stored(word_counts(training), "word_counts")
    sent = _sent_table(counts)
    w = fit_network(training, sent, id_col)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(sent)
        for b in batches:
            for first in range(0, len(b), DOCS_AT_A_TIME):
                some, rows, ids = b.iloc[first:first + DOCS_AT_A_TIME], [], []
                for text in some["text"]:
                    numbers, words = table.numbers(text)
                    ids.append(table.network[numbers])
                    missing = np.flatnonzero(numbers < 0)
                    rows.append((len(words), len(words) - len(missing), table.base[numbers].sum(), table.rare[numbers].sum(),
                                 b" ".join([words[i] for i in missing]).decode() if len(missing) else None))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "others"])
                out["score"] += gated.score(w, ids) / math.log(10)
                out.insert(0, "id", some["id"].to_numpy())
                yield out

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(docs.select(F.col(id_col).alias("id"), "text").mapInPandas(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, others string"), "scored_texts")
    table = WordTable(*sent.value[1:])
    n = F.coalesce("n", F.lit(0)) + 1
    others = scored.where("others is not null").select("id", F.explode(F.split("others", " ")).alias("word")).join(
        counts, "word", "left").groupBy("id").agg(
        F.count("n").alias("_known"),
        F.sum(F.log10(n / F.lit(table.total + table.distinct + 1))).alias("_base"),
        F.sum(F.log10(n / F.lit(table.rare_total + table.rare_distinct + 1))).alias("_rare"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(others, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens", plus("n_known", "_known"), F.lit(table.total).cast("long").alias("train_tokens"),
        plus("base_score", "_base"), plus("score", "_rare"))


def held_out() -> F.Column:
    """True for the seventh of the documents that the models never see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, with models learned from those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return log_likelihoods(docs, docs.where(~held_out())).withColumn("held_out", held_out())
