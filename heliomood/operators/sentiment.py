"""Lexicon-based sentiment of texts.

A text is lower-cased and tokenised; its tokens are looked up in a sentiment
lexicon and folded left to right into a list of *assessments* (scored
phrases), following these rules:

1. A three-word, else two-word, lexicon entry starting at a token is taken as
   one token (idioms).
2. A known word opens an assessment (polarity, subjectivity, intensity) unless
   a modifier is pending; then it overwrites the last assessment with
   polarity and subjectivity multiplied by the last intensity (clamped to
   -1..1) and takes its own intensity.
3. A pending negation marks that assessment negated and inverts its intensity.
4. Both pending values are reset; the word becomes the pending modifier if
   any of its lexicon tags is a modifier tag, and the pending negation if it
   is a negation word.
5. An unknown negation word becomes the pending negation; any other token
   longer than one character (outer apostrophes aside) clears it.
6. If both are pending and the modifier ends in an adverb suffix, the last
   assessment is negated and the negation cleared; otherwise a token longer
   than two characters clears the modifier.
7. Each `!` multiplies the last assessment's polarity by 1.25 (clamped).
8. `(!)` adds an irony assessment (0, 1); an emoticon or emoji adds a mood
   assessment (p, 1).
9. At the end negated polarities are multiplied by -0.5; the score is the
   mean over assessments, 0 when there are none.

Scoring is a narrow, row-local step: an Arrow-batched pandas UDF tokenises
each text and runs the fold, because the fold depends on token order and
state (an ordered scan, not a join plus an average). The lexicon reaches the
executors once, as a broadcast variable, when it is small enough (a lexicon
is a bounded resource table, checked against ``MAX_INLINE_LEXICON``); beyond
that bound the forms in each distinct text are joined to the lexicon, and the
scores joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliomood.functions.tokenize import EMOTICON_LOWER, IRONY_MARK, tokens

# Largest lexicon (distinct forms) shipped inside the query plan as a map.
MAX_INLINE_LEXICON = 200_000


@dataclass(frozen=True)
class LanguageProfile:
    """Language-specific settings of the sentiment rules."""

    lang: str
    negations: tuple[str, ...]
    modifier_tags: tuple[str, ...]
    adverb_suffixes: tuple[str, ...]


# Dutch: negation words, tags that modify the next word, adverb suffixes.
DUTCH = LanguageProfile("nl", ("geen", "gene", "ni", "niet", "nooit"), ("JJ", "RB"), ("ig", "isch", "lijk"))
# English: negation words, modifier tag, adverb suffix.
ENGLISH = LanguageProfile("en", ("no", "not", "n't", "never"), ("RB",), ("ly",))
# French: negation words, modifier tag, adverb suffix.
FRENCH = LanguageProfile("fr", ("n'", "ne", "ni", "non", "pas", "rien", "sans", "aucun", "jamais"), ("RB",), ("ment",))
# Italian: negation words, modifier tag, adverb suffix.
ITALIAN = LanguageProfile("it", ("mai", "no", "non"), ("RB",), ("mente",))

PROFILES = {p.lang: p for p in (DUTCH, ENGLISH, FRENCH, ITALIAN)}


# ---------------------------------------------------------------- lexicon

def lexicon_load(raw: DataFrame) -> DataFrame:
    """Clean a sentiment lexicon: one averaged entry per (lang, form, pos).

    Exact repeated rows count once; forms are trimmed and lower-cased; missing
    polarity and subjectivity mean 0 and missing intensity 1.
    """
    return (
        raw.dropDuplicates()
        .select(
            "lang",
            F.lower(F.trim("form")).alias("form"),
            "pos",
            F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
            F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
            F.coalesce("intensity", F.lit(1.0)).alias("intensity"),
        )
        .groupBy("lang", "form", "pos")
        .agg(
            F.avg("polarity").alias("polarity"),
            F.avg("subjectivity").alias("subjectivity"),
            F.avg("intensity").alias("intensity"),
            F.count(F.lit(1)).alias("senses"),
        )
    )


def word_entries(lexicon: DataFrame, profile: LanguageProfile) -> DataFrame:
    """Per form of one language: scores averaged over its tags, and a modifier flag.

    Input is the output of :func:`lexicon_load`.
    """
    return (
        lexicon.where(F.col("lang") == profile.lang)
        .groupBy("form")
        .agg(
            F.avg("polarity").alias("p"),
            F.avg("subjectivity").alias("s"),
            F.avg("intensity").alias("i"),
            F.bool_or(F.col("pos").isin(*profile.modifier_tags)).alias("mod"),
        )
    )


def _entries_dict(entries: DataFrame) -> dict | None:
    """The word entries as {form: (p, s, i, mod)}, or None when above the size bound."""
    rows = entries.limit(MAX_INLINE_LEXICON + 1).collect()
    if len(rows) > MAX_INLINE_LEXICON:
        return None
    d = {r["form"]: (float(r["p"]), float(r["s"]), float(r["i"]), bool(r["mod"])) for r in rows}
    if not d:
        raise ValueError("the sentiment lexicon has no entries for this language")
    return d


# ---------------------------------------------------------------- the fold

@dataclass
class Phrase:
    """A scored phrase while its text is being read."""

    words: list[str]
    polarity: float
    subjectivity: float
    intensity: float = 1.0
    label: str | None = None
    negated: bool = False

    def scale(self, polarity: float, subjectivity: float, factor: float) -> None:
        """Take new scores, multiplied by ``factor`` and kept within -1 and 1."""
        self.polarity = min(1.0, max(-1.0, polarity * factor))
        self.subjectivity = min(1.0, max(-1.0, subjectivity * factor))

    def result(self) -> tuple[str, float, float, str | None]:
        if self.negated:
            return " ".join(self.words), -0.5 * self.polarity, self.subjectivity, "negated"
        return " ".join(self.words), self.polarity, self.subjectivity, self.label


class WordScores:
    """Lexicon entries (polarity, subjectivity, intensity, is modifier) by form; knows which words begin an idiom."""

    def __init__(self, entries: dict[str, tuple[float, float, float, bool]]):
        self.entries = entries
        self.openers = {form.split(" ", 1)[0] for form in entries if " " in form}

    def units(self, toks: list[str]):
        """(unit, entry) from left to right; a unit is an idiom of three or two tokens, or one token (entry None if unknown)."""
        at = 0
        while at < len(toks):
            width = min(3, len(toks) - at) if toks[at] in self.openers else 1
            while width > 1 and " ".join(toks[at:at + width]) not in self.entries:
                width -= 1
            unit = " ".join(toks[at:at + width])
            yield unit, self.entries.get(unit)
            at += width


class Reader:
    """Reads the units of one text and keeps its phrases, the pending modifier and the pending negation."""

    def __init__(self, profile: LanguageProfile):
        self.profile, self.phrases = profile, []
        self.modifier = self.negation = ""

    def known(self, word: str, entry: tuple[float, float, float, bool]) -> None:
        """Rules 2 to 4."""
        polarity, subjectivity, intensity, modifies = entry
        if self.modifier:
            phrase = self.phrases[-1]
            phrase.scale(polarity, subjectivity, phrase.intensity)
            phrase.words.append(word)
            phrase.intensity, phrase.label = intensity, None
        else:
            phrase = Phrase([word], polarity, subjectivity, intensity)
            self.phrases.append(phrase)
        if self.negation:
            phrase.words.insert(0, self.negation)
            phrase.negated, phrase.intensity = True, 1.0 / (intensity or 1.0)
        self.modifier = word if modifies else ""
        self.negation = word if word in self.profile.negations else ""

    def unknown(self, word: str) -> None:
        """Rules 5 to 8."""
        if word in self.profile.negations:
            self.negation = word
        elif len(word.strip("'")) > 1:
            self.negation = ""
        if self.negation and self.modifier.endswith(self.profile.adverb_suffixes):
            self.phrases[-1].words.append(self.negation)
            self.phrases[-1].negated, self.negation = True, ""
        elif len(word) > 2:
            self.modifier = ""
        if word == "!" and self.phrases:
            loud = self.phrases[-1]
            loud.words.append(word)
            loud.polarity = min(1.0, max(-1.0, 1.25 * loud.polarity))
        elif word == IRONY_MARK:
            self.phrases.append(Phrase([word], 0.0, 1.0, label="irony"))
        elif word in EMOTICON_LOWER:
            self.phrases.append(Phrase([word], EMOTICON_LOWER[word], 1.0, label="mood"))


def score_text(text: str | None, scores: WordScores, profile: LanguageProfile) -> tuple[float, float, list]:
    """(polarity, subjectivity, phrases) of one text; null or one-character text gives 0, 0."""
    reader = Reader(profile)
    for unit, entry in scores.units(tokens(text.lower()) if text and len(text) > 1 else []):
        if entry is None:
            reader.unknown(unit)
        else:
            reader.known(unit, entry)
    found = [phrase.result() for phrase in reader.phrases]
    n = len(found) or 1
    return sum(x[1] for x in found) / n, sum(x[2] for x in found) / n, found


_SCORE_TYPE = T.StructType([T.StructField("polarity", T.DoubleType()), T.StructField("subjectivity", T.DoubleType())])
_ASSESS_TYPE = T.ArrayType(T.StructType([
    T.StructField("words", T.StringType()), T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()), T.StructField("label", T.StringType()),
]))


def _as_column(results: list[tuple[float, float, list]], keep_all: bool) -> pd.Series | pd.DataFrame:
    if keep_all:
        return pd.Series([[dict(zip(("words", "polarity", "subjectivity", "label"), x)) for x in r[2]] for r in results],
                         dtype=object)
    return pd.DataFrame({"polarity": [r[0] for r in results], "subjectivity": [r[1] for r in results]})


def _typed(run, keep_all: bool):
    """``run`` as a pandas UDF that returns phrases or scores."""
    run.__annotations__["return"] = pd.Series if keep_all else pd.DataFrame
    return F.pandas_udf(run, _ASSESS_TYPE if keep_all else _SCORE_TYPE)


def _score_udf(bc, profile: LanguageProfile, keep_all: bool):
    def run(texts: pd.Series):
        return _as_column([score_text(t, bc.value, profile) for t in texts], keep_all)
    return _typed(run, keep_all)


def _joined_udf(profile: LanguageProfile, keep_all: bool):
    """Scores each text by the lexicon entries (form, p, s, i, mod) that were joined to it."""
    def run(texts: pd.Series, found: pd.Series):
        return _as_column([score_text(t, WordScores({e["form"]: (e["p"], e["s"], e["i"], e["mod"]) for e in entries}), profile)
                           for t, entries in zip(texts, found)], keep_all)
    return _typed(run, keep_all)


def _score_struct(texts: DataFrame, text_col: str, entries: DataFrame, profile: LanguageProfile,
                  keep_all: bool, out_col: str) -> DataFrame:
    """Add ``out_col``: struct(polarity, subjectivity), or the assessment array when ``keep_all``."""
    d = _entries_dict(entries)
    if d is None:
        return _score_by_join(texts, text_col, entries, profile, keep_all, out_col)
    bc = texts.sparkSession.sparkContext.broadcast(WordScores(d))
    return texts.withColumn(out_col, _score_udf(bc, profile, keep_all)(F.col(text_col)))


def _score_by_join(texts: DataFrame, text_col: str, entries: DataFrame, profile: LanguageProfile,
                   keep_all: bool, out_col: str) -> DataFrame:
    """Scoring for lexicons too large to ship whole: the forms that may occur in each
    distinct text are joined to the lexicon, and the text is scored by those found."""
    distinct = texts.where(F.length(text_col) > 1).select(F.col(text_col).alias("_t")).distinct()
    forms = distinct.select("_t", F.explode(_forms_udf("_t")).alias("form")).join(entries, "form")
    found = forms.groupBy("_t").agg(F.collect_list(F.struct("form", "p", "s", "i", "mod")).alias("_found"))
    scored = distinct.join(found, "_t", "left").select(
        F.col("_t").alias(text_col),
        _joined_udf(profile, keep_all)(F.col("_t"), F.coalesce("_found", F.array())).alias(out_col))
    return texts.join(scored, text_col, "left")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _forms_udf(texts: pd.Series) -> pd.Series:
    """All different runs of one to three tokens of each text."""
    def forms(toks: list[str]) -> list[str]:
        return sorted({" ".join(toks[i:i + n]) for n in (1, 2, 3) for i in range(len(toks) - n + 1)})
    return pd.Series([forms(tokens(t.lower())) for t in texts], dtype=object)


def score_texts(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                profile: LanguageProfile = DUTCH, threshold: float = 0.1) -> DataFrame:
    """Add polarity, subjectivity and positive columns to every row of ``df``.

    ``lexicon`` is the output of :func:`lexicon_load`. Null or one-character
    texts score 0.0, 0.0, false.
    """
    entries = word_entries(lexicon, profile)
    scored = _score_struct(df, text_col, entries, profile, False, "_score")
    pol = F.coalesce(F.col("_score.polarity"), F.lit(0.0))
    return (scored
            .withColumn("polarity", pol)
            .withColumn("subjectivity", F.coalesce(F.col("_score.subjectivity"), F.lit(0.0)))
            .withColumn("positive", pol >= F.lit(threshold))
            .drop("_score"))


def polarity_of(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                profile: LanguageProfile = DUTCH, out_col: str = "score") -> DataFrame:
    """Add one column with the polarity of ``text_col`` (0.0 for null or short text)."""
    entries = word_entries(lexicon, profile)
    scored = _score_struct(df, text_col, entries, profile, False, "_score")
    return scored.withColumn(out_col, F.coalesce(F.col("_score.polarity"), F.lit(0.0))).drop("_score")


def assessments(df: DataFrame, lexicon: DataFrame, id_col: str = "id", text_col: str = "text",
                profile: LanguageProfile = DUTCH) -> DataFrame:
    """One row per scored phrase: (id, seq, words, polarity, subjectivity, label)."""
    entries = word_entries(lexicon, profile)
    scored = _score_struct(df.select(id_col, text_col), text_col, entries, profile, True, "_score")
    return (scored
            .select(id_col, F.posexplode("_score").alias("seq", "a"))
            .select(id_col, (F.col("seq") + 1).cast("int").alias("seq"),
                    F.col("a.words").alias("words"), F.col("a.polarity").alias("polarity"),
                    F.col("a.subjectivity").alias("subjectivity"), F.col("a.label").alias("label")))
