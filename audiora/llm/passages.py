"""Fuzzy passages that documents share, found by collinear chaining of word seeds.

The steps are those of a read aligner: every document gives its seeds (hashes
of a few words within a short span), equal seeds of two documents are joined,
seeds in the same order in both are chained, and the words along each chain are
aligned to find where the shared passage begins and ends.

Seeds are shuffled once. A seed takes six words in a fixed pattern over
ten, so unrelated texts hardly ever share one, while of fifty words with ten
changed a few seeds stay. Each document is paired with the first that has the
same seed, not with all. An exact repeat that no single earlier document holds
as a whole is found by the hash of its run of seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiora.llm.tables import broadcast_if_small, small_slices, written

# The words of a seed, counted from its first.
PATTERN = (0, 1, 3, 5, 6, 9)
SPAN = PATTERN[-1] + 1
# About every other seed is kept, and at least one of so many in a row.
KEPT_OF = 8
# What a run of seeds counts in a chain besides the words from its first to its last seed.
RUN_WORTH = 16
# Seeds on one diagonal further apart than this start a new run.
MAX_STEP = 48
# What a word between two chained runs costs, in either document, against 1 for a word inside a run.
GAP_COST = 0.1
PAGE_WORDS = 64
# Words hashed at a time.
STRETCH = 1 << 16
# Seeds of texts with about so many words are matched before the shuffle.
GROUP_WORDS = 1 << 18
# Characters of text for each part into which the seeds are dealt out.
PART_CHARS = 1 << 23
WORD = r"[^\x20\x09-\x0D]+"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = np.random.default_rng(6).integers(1, 1 << 63, 64 + len(PATTERN), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = 0x9E3779B97F4A7C15


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word, A to Z in lower case; words are separated by ASCII white space."""
    words = text.encode().translate(_LOWER).split()
    parts = [np.zeros(0, np.uint64)]
    for at in range(0, len(words), STRETCH):
        some = words[at : at + STRETCH]
        data = np.frombuffer(b"".join(some), np.uint8)
        lengths = np.array([len(w) for w in some])
        begins = np.cumsum(lengths) - lengths
        place = (np.arange(len(data)) - np.repeat(begins, lengths)) & 63
        parts.append(np.add.reduceat((data + np.uint64(1)) * _FACTORS[place], begins))
    hashes = np.concatenate(parts)
    return hashes ^ hashes >> np.uint64(29)


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and places of the seeds that are kept, a place being that of the first word.

    A seed is kept if a bit of it is set, and also if that of none of the seven
    before it or of none of the seven after it is. So equal stretches keep
    equal seeds, and a text that repeats one line keeps some too.
    """
    count = max(len(hashes) - SPAN + 1, 0)
    values = sum((hashes[o : o + count] * _FACTORS[64 + i] for i, o in enumerate(PATTERN)), np.zeros(count, np.uint64))
    values = (values ^ values >> np.uint64(31)) * np.uint64(_ODD)
    values ^= values >> np.uint64(32)
    chosen = values >> np.uint64(63) == 1
    sums = np.cumsum(np.concatenate((np.zeros(KEPT_OF, np.int64), chosen, np.zeros(KEPT_OF - 1, np.int64))))
    before = sums[KEPT_OF - 1 : KEPT_OF - 1 + count] - sums[:count]
    after = sums[2 * KEPT_OF - 1 :] - sums[KEPT_OF : KEPT_OF + count]
    places = np.flatnonzero(chosen | (before == 0) | (after == 0))
    return values[places], places


def _short_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def match_first(values: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with one of the first document, by number, that has the same value: (rows, partners).

    Rows of a document stand in the order of their places. The first place of a
    value is paired with the first, the second with the second and so on, and
    again from the first when the first document has fewer. So a line repeated
    on end keeps its places in order in both documents.
    """
    order = np.argsort(values, kind="stable")
    again = values[order[1:]] == values[order[:-1]]
    order = order[np.concatenate((again, [False])) | np.concatenate(([False], again))] if len(order) else order
    order = order[np.lexsort((docs[order], values[order]))]
    own, held = values[order], docs[order]
    new_value = np.concatenate(([True], own[1:] != own[:-1]))[: len(own)]
    new_doc = new_value | np.concatenate(([True], held[1:] != held[:-1]))[: len(own)]
    at = np.arange(len(own))
    value_start = np.maximum.accumulate(np.where(new_value, at, 0))
    doc_start = np.maximum.accumulate(np.where(new_doc, at, 0))
    sizes = np.diff(np.append(np.flatnonzero(new_doc), len(own)))
    later = np.flatnonzero(doc_start != value_start)
    first_size = sizes[(np.cumsum(new_doc) - 1)[value_start[later]]]
    return order[later], order[value_start[later] + (later - doc_start[later]) % first_size]


SEEDS = "part int, docs array<long>, places array<int>, seeds array<int>, others array<long>, other_places array<int>"
MATCHES = "later long, earlier long, at int, earlier_at int, seed int"


def _lists(edges: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
    offsets = pa.array(edges.astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]


def _match_group(found: list[tuple[int, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Match the seeds of some texts with each other; deal out those that are left, and the matches, over the parts."""
    found = sorted(found, key=lambda f: f[0])
    kept = [seeds(hashes) for _, hashes in found]
    values, places = (np.concatenate(x) for x in zip(*kept))
    docs = np.repeat(np.array([doc_id for doc_id, _ in found], np.int64), [len(v) for v, _ in kept])
    places, names = places.astype(np.int32), values.astype(np.uint32).view(np.int32)
    later, earlier = match_first(values, docs)
    left = np.ones(len(values), bool)
    left[later] = False
    left = np.flatnonzero(left)
    part = ((values[left] >> np.uint64(32) & np.uint64(0x7FFFFFFF)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    left, part = left[order], part[order]
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[: len(part)])
    names_of = [f.split()[0] for f in SEEDS.split(", ")]
    rows = _lists(np.append(edges, len(part)), docs[left], places[left], names[left])
    none = [pa.nulls(len(edges), rows[0].type), pa.nulls(len(edges), rows[1].type)]
    yield pa.RecordBatch.from_arrays([pa.array(part[edges]), *rows, *none], names_of)
    edges = np.arange(0, len(later), 4096)
    rows = _lists(np.append(edges, len(later)), docs[later], places[later], names[later], docs[earlier], places[earlier])
    spread = (np.arange(len(edges)) + abs(found[0][0])) % parts
    yield pa.RecordBatch.from_arrays([pa.array(spread.astype(np.int32)), *rows], names_of)


def _emit_seeds(parts: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = [], 0
        for batch in _short_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found.append((doc_id, word_hashes(text.as_py())))
                words += len(found[-1][1])
                if words >= GROUP_WORDS:
                    yield from _match_group(found, parts)
                    found, words = [], 0
        if found:
            yield from _match_group(found, parts)
        # Python workers are used again, so what this step held goes back to the system.
        pa.default_memory_pool().release_unused()

    return emit


def _emit_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in MATCHES.split(", ")]
    for table in whole_groups(batches, ("part",)):
        matched = table["others"].is_valid()
        done = table.filter(matched)
        columns = [done[c].combine_chunks().flatten() for c in ("docs", "others", "places", "other_places", "seeds")]
        for at in range(0, len(columns[0]), 1 << 16):
            yield pa.RecordBatch.from_arrays([c.slice(at, 1 << 16) for c in columns], names)
        rest = table.filter(pa.compute.invert(matched))
        docs, places, own = (rest[c].combine_chunks().flatten().to_numpy() for c in ("docs", "places", "seeds"))
        part = np.repeat(rest["part"].to_numpy().astype(np.int64), pa.compute.list_value_length(rest["docs"]).to_numpy())
        later, earlier = match_first(part << 32 | own.view(np.uint32), docs)
        for at in range(0, len(later), 1 << 16):
            a, b = later[at : at + (1 << 16)], earlier[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (docs[a], docs[b], places[a], places[b], own[a])], names)


def shared_seeds(texts: DataFrame) -> DataFrame:
    """Seeds that documents share: (later, earlier, at, earlier_at, seed), places counted in words.

    Most seeds occur in one text only. They are shuffled in packed rows, eight
    bytes and a document's number each. Seeds that texts of one group share are
    matched before the shuffle, so a line that very many texts have does not
    meet in one task.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(256, chars // PART_CHARS)
    packed = texts.mapInArrow(_emit_seeds(parts), SEEDS)
    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(_emit_matches, MATCHES)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of a key lie in one table."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        last = np.ones(len(table), bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1]
        start = len(table) - int(last.sum())
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None:
        yield held


class PrefixMaximum:
    """Fenwick tree: the largest value, and where it came from, among the places before a given one."""

    def __init__(self, size: int):
        self._best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: float, source: int) -> None:
        place += 1
        while place < len(self._best):
            if value > self._best[place][0]:
                self._best[place] = (value, source)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        best = (0.0, -1)
        while place > 0:
            best = max(best, self._best[place])
            place -= place & -place
        return best


def chain_runs(runs: np.ndarray) -> list[np.ndarray]:
    """Chains of runs (at, earlier_at, steps) that follow each other in both documents, best first.

    A chain scores the words of its runs and RUN_WORTH for each, less
    GAP_COST for every word between them in either document. The cost is a difference of two sums, one for
    each run, so the best predecessor is a prefix maximum over earlier_at.
    """
    if len(runs) == 1:
        return [runs]
    begin, other, steps = runs.T.tolist()
    ranks = {q: i for i, q in enumerate(sorted({q + s for q, s in zip(other, steps)} | set(other)))}
    offset = GAP_COST * (max(b + s for b, s in zip(begin, steps)) + max(q + s for q, s in zip(other, steps)))
    reached = PrefixMaximum(len(ranks))
    score, previous = [0.0] * len(runs), [-1] * len(runs)
    # A run can be continued once its last seed lies behind; at equal places beginnings go first.
    events = sorted([(b, 0, i) for i, b in enumerate(begin)] + [(b + s, 1, i) for i, (b, s) in enumerate(zip(begin, steps))])
    for _, ends, i in events:
        if ends:
            place = GAP_COST * (begin[i] + other[i] + 2 * steps[i])
            reached.put(ranks[other[i] + steps[i]], score[i] + place + offset, i)
        else:
            value, source = reached.before(ranks[other[i]])
            gain = value - offset - GAP_COST * (begin[i] + other[i])
            linked = source >= 0 and gain > 0
            score[i] = steps[i] + RUN_WORTH + (gain if linked else 0.0)
            previous[i] = source if linked else -1
    free, chains = [True] * len(runs), []
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and free[i]:
            free[i] = False
            links.append(i)
            i = previous[i]
        if links:
            chains.append(runs[links[::-1]])
    return chains


def uncovered_stretches(doc: np.ndarray, at: np.ndarray, seed: np.ndarray, run: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretches of shared seeds over ``size`` words that no run holds as a whole: (doc, at, hash).

    The rows are matches sorted by run and place. A stretch begins at a shared
    seed, and all seeds in it are shared, though with different documents.
    """
    order = np.lexsort((at, doc))
    new = np.concatenate(([True], (np.diff(doc[order]) != 0) | (np.diff(at[order]) != 0)))
    number = np.empty(len(at), np.int64)
    number[order] = np.cumsum(new) - 1
    doc, place, value = doc[order][new], at[order][new].astype(np.int64), seed[order][new].view(np.uint32).astype(np.uint64)
    # The last of the places that follow each other within the run of a match.
    joined = (np.diff(run) == 0) & (np.diff(number) == 1)
    ends = np.where(np.concatenate((joined, [False])), len(at), np.arange(len(at)))
    covered = np.zeros(len(place), np.int64)
    np.maximum.at(covered, number, number[np.minimum.accumulate(ends[::-1])[::-1]])
    breaks = np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(place) > KEPT_OF)))
    segment = np.cumsum(breaks) - 1
    wide = int(place.max()) + size + 1
    last = np.searchsorted(segment * wide + place, segment * wide + place + size, side="right") - 1
    wanted = np.flatnonzero((place[last] > place + size - KEPT_OF) & (covered < last))
    powers, inverses = (
        np.cumprod(np.append(np.uint64(1), np.full(wide, x, np.uint64)), dtype=np.uint64) for x in (_ODD, pow(_ODD, -1, 1 << 64))
    )
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((value + np.uint64(1)) * powers[place], dtype=np.uint64)))
    found = (sums[last[wanted] + 1] - sums[wanted]) * inverses[place[wanted]]
    return doc[wanted], place[wanted].astype(np.int32), (found ^ found >> np.uint64(32)).view(np.int64)


CHAINS = "later long, earlier long, runs array<int>, at int, stretch long"


def _emit_chains(size: int | None):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in CHAINS.split(", ")]
        for table in whole_groups(batches, ("later",)):
            later, earlier, at, other, seed = (table[c].to_numpy() for c in ("later", "earlier", "at", "earlier_at", "seed"))
            pair = np.cumsum(np.concatenate(([0], (np.diff(later) != 0) | (np.diff(earlier) != 0))))
            order = np.lexsort((at, at - other, pair))
            later, earlier, at, other, seed, pair = (x[order] for x in (later, earlier, at, other, seed, pair))
            new = (np.diff(pair) != 0) | (np.diff(at - other) != 0) | (np.diff(at) > MAX_STEP)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            stops = np.concatenate((starts[1:], [len(at)])) - 1
            runs = np.stack((at[starts], other[starts], at[stops] - at[starts]), axis=1)
            edges = np.concatenate(([0], np.flatnonzero(np.diff(pair[starts])) + 1, [len(starts)])).tolist()
            rows = [(starts[a], chain.ravel()) for a, b in zip(edges, edges[1:]) for chain in chain_runs(runs[a:b])]
            first = np.array([r[0] for r in rows])
            offsets = np.concatenate(([0], np.cumsum([len(r[1]) for r in rows])))
            chains = _lists(offsets, np.concatenate([r[1] for r in rows]).astype(np.int32))
            none = [pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(later[first]), pa.array(earlier[first]), *chains, *none], names)
            if size is not None:
                run = np.cumsum(np.concatenate(([0], new)))
                doc, place, stretch = map(pa.array, uncovered_stretches(later, at, seed, run, size))
                none = [pa.nulls(len(doc), pa.int64()), pa.nulls(len(doc), chains[0].type)]
                yield pa.RecordBatch.from_arrays([doc, *none, place, stretch], names)

    return emit


def _chained(matches: DataFrame, size: int | None = None) -> DataFrame:
    """Chains of the matches of each document, and its stretches over ``size`` words that no chain holds.

    All matches of a later document meet in one task; they are as many as the
    document is long, however many documents share a passage.
    """
    return (
        matches.repartition("later")
        .sortWithinPartitions("later", "earlier", "at", "earlier_at")
        .mapInArrow(_emit_chains(size), CHAINS)
    )


def seed_chains(texts: DataFrame, min_words: int) -> DataFrame:
    """Chains of shared seeds: (later, earlier, runs), runs as flat triples (at, earlier_at, steps).

    A stretch whose seeds all are shared, but with different earlier documents,
    may still be an exact repeat of a passage that some other document has. It
    is paired with the first document that has the same stretch.
    """
    # Within an exact repeat of min_words words the first kept seed comes after KEPT_OF - 1 words at most.
    size = max(min_words - SPAN - KEPT_OF + 1, 1)
    found = written(_chained(shared_seeds(texts), size), "passage-chains")
    stretches = found.filter("earlier is null").select("later", "at", "stretch")
    firsts = stretches.groupBy(F.col("stretch").alias("held")).agg(F.min(F.struct("later", "at")).alias("first"))
    ends = F.explode(F.array(F.lit(0), F.lit(size))).alias("step")
    matches = (
        stretches.join(firsts, F.col("stretch") == F.col("held"))
        .filter("later != first.later")
        .select("later", F.col("first.later").alias("earlier"), "at", F.col("first.at").alias("earlier_at"), ends)
        .select("later", "earlier", (F.col("at") + F.col("step")).alias("at"), (F.col("earlier_at") + F.col("step")).alias("earlier_at"), F.lit(0).alias("seed"))
    )
    return found.filter("earlier is not null").unionByName(_chained(matches)).select("later", "earlier", "runs")


def align(own: np.ndarray, other: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of ``own`` its partner's place in ``other`` (-1 for none) and whether the two are equal.

    Within a run words lie on one diagonal. Between two runs the words change
    from the first to the second diagonal at the place that gives most equal
    words; before the first and after the last run they stay on the diagonal.
    """
    size = len(own)
    partner = np.full(size, -1, np.int64)
    shifts = runs[:, 1] - runs[:, 0]

    def equal(a: int, b: int, shift: int) -> np.ndarray:
        places = np.arange(a, b) + shift
        inside = (places >= 0) & (places < len(other))
        return inside & (own[a:b] == other[np.clip(places, 0, max(len(other) - 1, 0))])

    switch = [0]
    for (a, _, steps), (b, _, _), left, right in zip(runs, runs[1:], shifts, shifts[1:]):
        low, high = a + steps, max(b, a + steps)
        gains = np.concatenate(([0], np.cumsum(equal(low, high, left).astype(np.int64) - equal(low, high, right))))
        switch.append(int(low + gains.argmax()))
    switch.append(size)
    matched = np.zeros(size, bool)
    for a, b, shift in zip(switch, switch[1:], shifts):
        if a < b:
            places = np.arange(a, b) + shift
            partner[a:b] = np.where((places >= 0) & (places < len(other)), places, -1)
            matched[a:b] = equal(a, b, shift)
    return partner, matched


def good_stretches(matched: np.ndarray, min_words: int, min_share: float) -> list[tuple[int, int]]:
    """Stretches of at least ``min_words`` words of which ``min_share`` or more match, the best first.

    They begin and end with a match. The best stretch has the largest sum when
    a match counts 1 - min_share and any other word -min_share, among those that
    are long enough; the search goes on left and right of it.
    """
    found, waiting = [], [(0, len(matched))]
    least = max(min_words, 1)
    while waiting:
        low, high = waiting.pop()
        if high - low < least:
            continue
        own = matched[low:high]
        sums = np.concatenate(([0.0], np.cumsum(np.where(own, 1 - min_share, -min_share))))
        before = np.where(own, sums[:-1], np.inf)[: len(own) - least + 1]
        rise = np.where(own[least - 1 :], sums[least:], -np.inf) - np.minimum.accumulate(before)
        stop = int(rise.argmax()) + least
        # Sums of fractions: a share of just min_share may come out a little below 0.
        if rise[stop - least] < -1e-6:
            continue
        start = int(before[: stop - least + 1].argmin())
        found.append((low + start, low + stop))
        waiting += [(low, low + start), (low + stop, high)]
    return found


def _emit_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _short_batches(batches):
        rows = []
        for doc_id, text, pages in zip(batch["doc_id"].to_pylist(), batch["text"], batch["pages"].to_pylist()):
            hashes = (word_hashes(text.as_py()) >> np.uint64(32)).astype(np.uint32)
            rows += [(doc_id, p, hashes[p * PAGE_WORDS : (p + 1) * PAGE_WORDS].tobytes()) for p in pages if p * PAGE_WORDS < len(hashes)]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("page_doc", "page", "words"), map(list, zip(*rows)))))


def _emit_passages(min_words: int, min_share: float):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ("chain",)):
            rows, found = table.to_pylist(), []
            starts = [i for i, r in enumerate(rows) if not i or r["chain"] != rows[i - 1]["chain"]]
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                sides: list[dict[int, bytes]] = [{}, {}]
                for row in rows[a:b]:
                    sides[row["side"]][row["page"]] = row["words"]
                if not all(sides):
                    continue
                words = [np.frombuffer(b"".join(side.values()), np.uint32) for side in sides]
                shift = [min(side) * PAGE_WORDS for side in sides]
                runs = np.array(next(r["runs"] for r in rows[a:b] if r["runs"])).reshape(-1, 3) - [*shift, 0]
                partner, matched = align(*words, runs)
                for start, stop in good_stretches(matched, min_words, min_share):
                    places = partner[start:stop][matched[start:stop]]
                    found.append(
                        (
                            rows[a]["later"],
                            start + shift[0],
                            stop - start,
                            rows[a]["earlier"],
                            int(places[0]) + shift[1],
                            int(places[-1] - places[0]) + 1,
                            float(matched[start:stop].mean()),
                        )
                    )
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(PASSAGE_COLUMNS, map(list, zip(*found)))))
        pa.default_memory_pool().release_unused()

    return emit


PASSAGE_COLUMNS = ("doc_id", "start_word", "n_words", "earlier_doc_id", "earlier_start_word", "earlier_n_words", "equal_share")


def copied_texts(texts: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has: (copy_id, original_id), the original being the first."""
    hashed = texts.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = hashed.groupBy(F.col("a").alias("first_a"), F.col("b").alias("first_b")).agg(F.min("doc_id").alias("original_id"))
    found = hashed.join(firsts, (F.col("a") == F.col("first_a")) & (F.col("b") == F.col("first_b"))).filter("doc_id != original_id")
    return written(found.select(F.col("doc_id").alias("copy_id"), "original_id").distinct(), "passage-copies")


def _whole_copies(texts: DataFrame, copies: DataFrame, min_words: int) -> DataFrame:
    """Copies as passages: the whole text, if it is long enough."""
    originals = broadcast_if_small(written(copies.select(F.col("original_id").alias("wanted_id")).distinct(), "passage-originals"))
    sizes = texts.join(originals, F.col("doc_id") == F.col("wanted_id")).select("wanted_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n"))
    sizes = sizes.filter(F.col("n") >= max(min_words, 1)).distinct()
    zero = F.lit(0).cast("long")
    return copies.join(sizes, F.col("original_id") == F.col("wanted_id")).select(
        F.col("copy_id").alias("doc_id"), zero.alias("start_word"), F.col("n").alias("n_words"), F.col("original_id").alias("earlier_doc_id"),
        zero.alias("earlier_start_word"), F.col("n").alias("earlier_n_words"), F.lit(1.0).alias("equal_share"),
    )


def shared_passages(docs: DataFrame, min_words: int = 50, min_share: float = 0.8) -> DataFrame:
    """Passages of a document that an earlier one, by doc_id, has too; one row per passage and pair.

    A passage has at least ``min_words`` words, of which ``min_share`` or more
    equal those of the other document in the same order. Words are counted
    from 0. Each document is compared with the first that has its seeds, so a
    passage in n documents gives about n rows. A copy of a whole text gives one
    row and is not compared any further. Null and short texts have no passages;
    rows with a null doc_id take no part, and rows that share a doc_id are one
    document. Only doc_id and text are read.
    """
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    copies = copied_texts(texts)
    originals = texts.join(broadcast_if_small(copies.select("copy_id")), F.col("doc_id") == F.col("copy_id"), "left_anti")
    chains = written(seed_chains(originals, min_words).withColumn("chain", F.monotonically_increasing_id()), "passage-pairs")
    return _aligned(docs, chains, min_words, min_share).unionByName(_whole_copies(texts, copies, min_words))


def _aligned(docs: DataFrame, chains: DataFrame, min_words: int, min_share: float) -> DataFrame:
    """Fetch the words along each chain, align them and return the passages."""
    last = F.slice("runs", -3, 3)
    # The only shared seeds of a short passage may lie at its very end or beginning.
    margin = min_words

    def request(side: int, doc: str):
        begin = F.greatest(F.get("runs", F.lit(side)) - margin, F.lit(0))
        end = F.get(last, F.lit(side)) + F.get(last, F.lit(2)) + SPAN + margin
        pages = F.sequence(F.floor(begin / PAGE_WORDS), F.floor(end / PAGE_WORDS))
        return chains.select(
            "chain", F.lit(side).alias("side"), "later", "earlier", F.col(doc).alias("doc_id"), "runs", F.posexplode(pages).alias("nth", "page")
        ).withColumn("runs", F.when((F.col("nth") == 0) & (F.col("side") == 0), F.col("runs")))

    requests = request(0, "later").unionByName(request(1, "earlier")).drop("nth")
    # A document has no more pages than its length gives, so this list is bounded by the document.
    wanted = written(
        requests.select("doc_id", "page").distinct().groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_list("page").alias("pages")),
        "passage-pages",
    )
    pages = (
        docs.filter("text is not null")
        .select("doc_id", "text")
        .join(broadcast_if_small(wanted, F.size("pages")), F.col("doc_id") == F.col("wanted_id"))
        .select("doc_id", "text", "pages")
        .mapInArrow(_emit_pages, "page_doc long, page long, words binary")
        .withColumnRenamed("page", "page_number")
    )
    return (
        requests.join(pages, (F.col("doc_id") == F.col("page_doc")) & (F.col("page") == F.col("page_number")))
        .select("chain", "side", "page", "later", "earlier", "runs", "words")
        .repartition("chain")
        .sortWithinPartitions("chain", "side", "page")
        .mapInArrow(
            _emit_passages(min_words, min_share),
            "doc_id long, start_word long, n_words long, earlier_doc_id long, earlier_start_word long, earlier_n_words long, equal_share double",
        )
    )


def _without(text: str, cuts: list[tuple[int, int]]) -> str:
    """The text without the words from a to b of each cut (a, b)."""
    data = np.frombuffer(text.encode(), np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    places = np.concatenate((begins, [len(data)]))
    keep = np.ones(len(data), bool)
    for a, b in cuts:
        keep[places[min(a, len(begins))] : places[min(b, len(begins))]] = False
    return data[keep].tobytes().decode()


def cut_passages(docs: DataFrame, min_words: int = 50, min_share: float = 0.8) -> DataFrame:
    """The documents without the passages that an earlier document has too.

    The first document with a passage keeps it. Documents that lose all their
    words are left out; all others keep their columns, with the text shortened.
    Rows with a null text or doc_id stay as they are. Rows that share a doc_id
    are taken for copies of one text and cut alike.
    """
    found = shared_passages(docs, min_words, min_share)
    # At most one cut per word of the document, however many others share it.
    longest = found.groupBy("doc_id", "start_word").agg(F.max("n_words").alias("n"))
    cuts = written(
        longest.groupBy(F.col("doc_id").alias("_cut_id")).agg(
            F.collect_list(F.struct(F.col("start_word").alias("a"), (F.col("start_word") + F.col("n")).alias("b"))).alias("_cuts")
        ),
        "passage-cuts",
    )

    @F.arrow_udf("string")
    def shorten(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in small_slices(batches):
            pairs = zip(texts.to_pylist(), spans.to_pylist())
            yield pa.array([_without(t, [(c["a"], c["b"]) for c in cut]) if t and cut else t for t, cut in pairs], pa.string())

    # Spark would evaluate the function again for the filter below if it took it for deterministic.
    shorten = shorten.asNondeterministic()
    cut = docs.join(broadcast_if_small(cuts, 2 * F.size("_cuts")), F.col("doc_id") == F.col("_cut_id"), "left").withColumn("text", shorten("text", "_cuts"))
    return cut.filter(F.col("_cuts").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("_cut_id", "_cuts")
