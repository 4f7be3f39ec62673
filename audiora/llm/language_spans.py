"""Language identification of mixed texts, word by word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
# Log-probability that a change of language within a text costs.
SWITCH_PENALTY = 12.0
# Texts are labelled together in groups of about this many characters.
GROUP_CHARS = 4 << 20

# Unicode blocks of scripts: first and last code point.
SCRIPTS = (
    ("latin", 0x0041, 0x024F),
    ("greek", 0x0370, 0x03FF),
    ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F),
    ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF),
    ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF),
    ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x1F00, 0x1FFF),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)
NAMES = ("none", *dict.fromkeys(name for name, _, _ in SCRIPTS), "other")


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """Script number of each code point; 0 for those that are not letters."""
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    table = np.where(letters, len(NAMES) - 1, 0).astype(np.uint8)
    for name, first, last in SCRIPTS:
        table[first : last + 1][letters[first : last + 1]] = NAMES.index(name)
    return table


@dataclass
class Words:
    """Words of several texts one after another: trigram buckets, scripts, and where each begins."""

    buckets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray


def read_words(words: list[str]) -> Words:
    """Hash the letter triplets of each lower-case word, its borders included as spaces."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    script = _script_table()[codes]
    return Words(
        ((mixed ^ mixed >> 15) * np.uint32(0x27D4EB2F) >> 17).astype(np.int32),
        begins,
        ends,
        np.maximum.reduceat(script, begins + 1),
        np.add.reduceat(script > 0, begins + 1, dtype=np.int64),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets by language, and which languages write in which script."""

    languages: tuple[str, ...]
    log_share: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word by language, and its number of letters.

        The word's script rules out languages that don't use it. Words without
        letters, or in a script that no language uses, tell nothing.
        """
        read = read_words(words)
        sums = np.zeros((len(read.buckets) + 1, len(self.languages)))
        np.cumsum(self.log_share[read.buckets], axis=0, out=sums[1:])
        scores = sums[read.ends] - sums[read.begins]
        candidates = self.writes[read.scripts]
        scores[~candidates] = -1e4
        scores[(read.letters == 0) | ~candidates.any(axis=1)] = 0
        return scores.astype(np.float32), read.letters


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the language of each word that makes the best sum of scores less the penalties for changes.

    ``scores`` holds the words of all texts one after another, ``counts`` the
    number of words of each. All texts advance one word per step; those that
    have ended drop out.
    """
    begins = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    begins, sizes = begins[order], counts[order]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for step, active in enumerate(running):
        at = begins[:active] + step
        now = best[:active]
        top = now.argmax(axis=1)
        switched = (now[np.arange(active), top] - penalty)[:, None]
        change = switched > now
        came_from[at] = np.where(change, top[:, None], same)
        best[:active] = np.where(change, switched, now) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        active = running[step]
        at = begins[:active] + step
        path[at] = state[:active]
        state[:active] = came_from[at, state[:active]]
    return path


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> list[dict]:
    """Spans, main language and its share of the letters for each text."""
    split = [(t or "").lower().split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    parts, some, size = [], [], 0
    for words in split:
        some += words
        size += len(words)
        if size > 200_000:
            parts.append(model.word_scores(some))
            some, size = [], 0
    if some:
        parts.append(model.word_scores(some))
    if not parts:
        return [{"spans": [], "language": UNKNOWN, "share": 0.0} for _ in texts]
    scores, letters = (np.concatenate(x) for x in zip(*parts))
    path = best_path(scores, counts, penalty)
    ends = np.cumsum(counts)
    labelled = []
    for begin, end in zip((ends - counts).tolist(), ends.tolist()):
        own, weight = path[begin:end], letters[begin:end]
        total = int(weight.sum())
        if not total:
            labelled.append({"spans": [], "language": UNKNOWN, "share": 0.0})
            continue
        starts = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [len(own)]))
        spans = [
            {"first_word": int(a), "words": int(b - a), "language": model.languages[own[a]]}
            for a, b in zip(starts, starts[1:])
        ]
        by_language = np.bincount(own, weight, len(model.languages))
        main = int(by_language.argmax())
        labelled.append({"spans": spans, "language": model.languages[main], "share": float(by_language[main] / total)})
    return labelled


def learn_languages(labelled: DataFrame, max_docs: int = 2_000) -> LanguageModel | None:
    """Learn from texts with a known language (doc_id, text, lang); None if there is none.

    About ``max_docs`` texts of each language, chosen by a hash of doc_id, are
    counted on the executors; the driver gets one row per language and trigram
    bucket at most.
    """
    known = labelled.filter("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n)))), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) * F.lit(2.0**-53)

    def count(batches):
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = text.lower().split()
                if not words:
                    continue
                read = read_words(words)
                inside = np.ones(len(read.buckets), bool)
                inside[read.ends[:-1]] = False
                found = np.bincount(read.buckets[inside], minlength=BUCKETS + len(NAMES))
                found[BUCKETS:] = np.bincount(read.scripts, read.letters, len(NAMES))
                keys = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [language] * len(keys), "feature": keys.astype(np.int32), "n": found[keys].astype(np.int64)}
                )

    counts = (
        known.filter(draw < share)
        .select("lang", "text")
        .mapInArrow(count, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = tuple(sorted(sizes))
    table = np.zeros((BUCKETS + len(NAMES), len(languages)))
    place = {language: i for i, language in enumerate(languages)}
    table[counts["feature"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    writes = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), writes)


LABELS = "struct<spans: array<struct<first_word: int, words: int, language: string>>, language: string, share: double>"


def language_labels(text: Column, model: LanguageModel | None, penalty: float = SWITCH_PENALTY) -> Column:
    """Spans of one language each, the language with most letters, and its share of the letters.

    A null text and one without letters has no spans and the language ``und``.
    Where nothing was learned, every text is ``und``.
    """
    if model is None:
        return F.from_json(F.lit('{"spans": [], "language": "und", "share": 0.0}'), LABELS)

    @F.arrow_udf(LABELS)
    def label(texts: pa.Array) -> pa.Array:
        labelled, group, size = [], [], 0
        for text in texts:
            group.append(text.as_py())
            size += len(group[-1] or "")
            if size > GROUP_CHARS:
                labelled += label_texts(group, model, penalty)
                group, size = [], 0
        labelled += label_texts(group, model, penalty)
        return pa.array(
            labelled,
            pa.struct(
                [
                    ("spans", pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("language", pa.string())]))),
                    ("language", pa.string()),
                    ("share", pa.float64()),
                ]
            ),
        )

    return label(text)
