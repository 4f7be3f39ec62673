"""URL filters: all wildcard rules simulated at once by a bit-parallel automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, from a path prefix on."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def globs(self) -> tuple[str, str]:
        """``*`` stands for any run without a slash, ``**`` for any run."""
        return f"{self.text}**", f"*.{self.text}**"


class GlobAutomaton:
    """Shift-And masks of many globs, packed one after another into 64-bit words.

    A glob has one bit for its start and one for each literal byte. A bit that
    is followed by a wildcard also stays set while the wildcard runs on. Globs
    must match the whole text. Where several match, the one listed first wins.
    """

    def __init__(self, globs: list[str]):
        starts, literals, near, far, self.owners = [], [], [], [], []
        for number, glob in enumerate(globs):
            starts.append(len(literals))
            literals.append(None)
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 2] == b"**":
                    far.append(len(literals) - 1)
                    i += 2
                elif data[i : i + 1] == b"*":
                    near.append(len(literals) - 1)
                    i += 1
                else:
                    literals.append(data[i])
                    i += 1
            self.owners.append((len(literals) - 1, number))
        self.words = len(literals) // WORD_BITS + 1
        self.start = self._mask(starts)
        self.step = np.stack([self._mask([b for b, c in enumerate(literals) if c == byte]) for byte in range(256)])
        stay = self._mask(near + far)
        self.stay = np.stack([self._mask(far) if byte == ord("/") else stay for byte in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)
        return mask

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """For each text the number of the first glob that matches it, or -1.

        The automaton reads one byte of every text per step; texts that have
        ended drop out, so the work is the sum of the lengths.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts[i] for i in order) or b"\0", np.uint8)
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, count in enumerate(running):
            byte = data[begins[:count] + at]
            now = state[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:count] = moved & self.step[byte] | now & self.stay[byte]
        found = np.full(len(texts), -1, np.int64)
        for bit, number in reversed(self.owners):
            found[state[:, bit // WORD_BITS] >> np.uint64(bit % WORD_BITS) & np.uint64(1) == 1] = number
        result = np.empty_like(found)
        result[order] = found
        return result


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule (its text, or null) and verdict for each URL.

    The longest rule that fits a URL decides; of equally long rules, one that
    blocks goes first, then text order. A URL that no rule fits, a null URL
    and one without ``://`` get the default verdict. Columns of the four names
    are replaced; all rows, repeated ones too, stay.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.verdict != "block", r.text))
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs()])

    @F.arrow_udf("int")
    def fitting(canonical: pa.Array) -> pa.Array:
        match = automaton.first_match([u.as_py().encode() for u in canonical])
        return pa.array(np.where(match < 0, -1, match // 2), pa.int32())

    def pick(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.when(F.col("_rule") >= 0, F.col("_rule")))

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("_rule", fitting(F.concat("host", "path")))
    if not ranked:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}).drop("_rule")
    return judged.withColumns(
        {
            "rule": pick([r.text for r in ranked]),
            "verdict": F.coalesce(pick([r.verdict for r in ranked]), F.lit(default)),
        }
    ).drop("_rule")
