"""Language of texts and of the spans within them.

The script of a word's first letter narrows the languages it can belong to.  Each word
then gets a score for each of these from the letter sequences in it, and Viterbi's
algorithm finds the labelling of all words that scores best when every change of
language costs ``SWITCH``.  Most texts are in one language throughout; a bound on what
any change could gain shows that at once, and only the others take the full search.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from relaylens.llm.tables import bounded_batches

#: Labelled texts of each language that the scores are learned from, at most.
TEXTS_PER_LANGUAGE = 400
#: Characters that each of them teaches, at most, so that a few very long ones neither fill the driver nor outweigh the rest.
CHARS_PER_TEXT = 20_000
#: What a change of language costs, in nats.
SWITCH = 16.0
_SLOT_BITS = 17
_LONGEST_GRAM = 4
_REMEMBERED = 200_000
#: First code points of the ranges in which letters belong to one script; letters of other ranges count as Latin.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"),
]
_STARTS = [start for start, _ in SCRIPTS]


def script_of(word: str) -> str | None:
    """Script of the word's first letter; None for a word without letters."""
    letter = next((c for c in word if c.isalpha()), None)
    return None if letter is None else SCRIPTS[bisect.bisect_right(_STARTS, ord(letter)) - 1][1]


def letter_sequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every sequence of 2, 3, ... ``_LONGEST_GRAM`` bytes in the words, the space before and after them
    included: for each length the number of the word, rising, and the slot of the sequence."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1
    value, inside = data.astype(np.uint64), np.ones(len(data), bool)
    for n in range(2, _LONGEST_GRAM + 1):
        value = value[:-1] << np.uint64(8) | data[n - 1 :]
        # only the first and the last byte may be a space
        inside = inside[:-1] & ~space[n - 2 : -1] if n > 2 else inside[:-1]
        ends = inside & ~(space[: len(inside)] & space[n - 1 :])
        yield word[: len(ends)][ends], (value[ends] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


@dataclass
class LanguageScores:
    """Scores of letter sequences for each language, and the languages written in each script."""

    languages: list[str]
    table: np.ndarray
    scripts: dict[str, np.ndarray]
    _place: dict[str, int] = field(default_factory=dict, repr=False)
    _of_place: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32), repr=False)

    @classmethod
    def learned(cls, texts: list[tuple[str, str]]) -> LanguageScores:
        """From pairs of language and text."""
        words: dict[str, Counter] = {}
        for language, text in texts:
            words.setdefault(language, Counter()).update(text.lower().split())
        languages = sorted(words)
        counts = np.full((1 << _SLOT_BITS, len(languages)), 0.1)
        scripts: dict[str, np.ndarray] = {}
        for i, language in enumerate(languages):
            seen: Counter = Counter()
            times = np.fromiter(words[language].values(), np.float64)
            for row, slot in letter_sequences(list(words[language])):
                counts[:, i] += np.bincount(slot, times[row], 1 << _SLOT_BITS)
            for word, n in words[language].items():
                seen[script_of(word)] += n
            for script, n in seen.items():
                # a few foreign words don't make a language one of that script
                if script and n >= 0.01 * seen.total():
                    scripts.setdefault(script, np.zeros(len(languages), bool))[i] = True
        table = np.log(counts / counts.sum(axis=0))
        # one share of a word's letter sequences overlaps the next: count each letter about once
        table = (table - table.mean(axis=1, keepdims=True)) / (_LONGEST_GRAM - 1)
        return cls(languages, table.astype(np.float32), scripts)

    def remember(self, words: set[str]) -> None:
        """Works out the scores of words not met before."""
        new = [w for w in words if w not in self._place]
        if not new or not self.languages:
            return
        scores = np.zeros((len(new), len(self.languages)), np.float32)
        for row, slot in letter_sequences(new):
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])[: len(row)]
            scores[row[starts]] += np.add.reduceat(self.table[slot], starts)
        narrow = {k: np.flatnonzero(~able) for k, able in self.scripts.items() if not able.all()}
        for i, word in enumerate(new):
            if not narrow and word.isalpha():
                continue
            script = script_of(word)
            if script is None:
                scores[i] = 0
            elif script in narrow:
                scores[i, narrow[script]] = scores[i].min() - 4 * SWITCH
        if len(self._place) > _REMEMBERED:
            self._place, self._of_place = {}, self._of_place[:0]
            return self.remember(words)
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        self._of_place = np.vstack([self._of_place.reshape(-1, len(self.languages)), scores])

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """Spans of words (by white space) in one language: first word, word after the last, language.

        A text without letters has none.
        """
        words = (text or "").lower().split()
        if not self.languages or not any(map(str.isalpha, text or "")):
            return []
        places = list(map(self._place.get, words))
        if None in places:
            self.remember(set(words))
            places = list(map(self._place.get, words))
        scores = self._of_place[places]
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
        before = np.vstack([np.zeros((1, gain.shape[1])), gain[:-1]])
        # the first and last stretch of a mixed labelling share one change; each one between them costs another
        if gain.max() + (gain[-1] - before).max() <= SWITCH and (gain - np.minimum.accumulate(before, axis=0)).max() <= SWITCH:
            return [(0, len(words), self.languages[best])]
        path = _best_path(scores)
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(words)]
        return [(a, b, self.languages[path[a]]) for a, b in zip(cuts, cuts[1:])]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of most words and its share of the words; ``und`` and 0 without letters."""
        share: Counter = Counter()
        for a, b, language in self.spans(text):
            share[language] += b - a
        if not share:
            return "und", 0.0
        language = min(share, key=lambda x: (-share[x], x))
        return language, share[language] / share.total()


def _best_path(scores: np.ndarray) -> np.ndarray:
    """Viterbi's algorithm with one penalty for every change of label."""
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        most = max(total)
        top, change = total.index(most), most - SWITCH
        came.append([i if t >= change else top for i, t in enumerate(total)])
        total = [(t if t >= change else change) + s for t, s in zip(total, row)]
    path = [max(range(len(total)), key=total.__getitem__)]
    for row in reversed(came):
        path.append(row[path[-1]])
    return np.array(path[::-1])


def learn_languages(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, chars_per_text: int = CHARS_PER_TEXT
) -> LanguageScores:
    """Learns from at most ``texts_per_language`` rows of each ``lang`` of ``labelled`` (``doc_id, text, lang``).

    A longer text than ``chars_per_text`` teaches that many characters; predictions always read whole texts.

    The rows with the smallest hashes of their ids serve.  Each language's number of rows
    tells below which hash about twice as many lie as are wanted, so only these are sorted.
    """
    usable = labelled.where("lang is not null and text is not null").withColumn("place", F.xxhash64("doc_id"))
    sizes = usable.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))  # one row per language
    share = F.lit(2.0 * texts_per_language + 50) / F.col("_n")
    near = usable.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(F.col("place") / 2.0**64 + 0.5 <= share)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    taught = F.substring("text", 1, chars_per_text).alias("text")
    sample = near.select("lang", taught, F.row_number().over(order).alias("n")).where(F.col("n") <= texts_per_language)
    return LanguageScores.learned([(r.lang, r.text) for r in sample.select("lang", "text").collect()])


def predict_languages(docs: DataFrame, scores: LanguageScores, label: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the columns ``label`` and ``score`` (0 to 1), from ``text`` alone; columns of these names are replaced.

    Null texts and texts without letters are ``und`` with score 0.
    """
    bounded_batches(docs.sparkSession)
    kept = docs.drop(label, score)
    schema = StructType([*kept.schema.fields, StructField(label, StringType()), StructField(score, DoubleType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores.remember({w for t in batch["text"] for w in (t.as_py() or "").lower().split()})
            found = [scores.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=schema.names)

    return kept.mapInArrow(of, schema)
