"""A Katz backoff language model over words, learned and applied at scale.

The probability of a word after another is its Good-Turing discounted share of
what followed there; what the discounts leave goes to all words not seen there,
in proportion to their own discounted frequency. The backoff weight of each
context makes the whole sum to one exactly.

Every word counts in pairs as itself. The most frequent ones, at most
``COMMON_WORDS`` of them, are known to every task and go by short numbers; all
others go by their hashes, and a join brings their probabilities to the parts
that need them. So that number bounds memory and changes no result.

Pair counts are dealt to parts of bounded size by the context. A context too
frequent for one part is dealt by the following word too, and its backoff
weight is put together from all its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.near_duplicates import groups
from fleetlake.llm.text import SubstringHashes, slices, utf8_bytes
from fleetlake.session import materialize

COMMON_WORDS = 1_000_000
PART_TOKENS = 1_500_000
PART_BYTES = 6 * PART_TOKENS
HELD_WORDS = 1_000_000
HASHED_BYTES = 1 << 19
MOST_DISCOUNTED = 5
END = np.uint64(1)

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words, A-Z lower-cased, each text closed by
    ``END``, and the texts' bounds among them."""
    data, bounds = utf8_bytes(column)
    word = ~_SPACE[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    filled = np.flatnonzero(np.diff(bounds))
    before[bounds[filled]] = False
    after[bounds[filled + 1] - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    last = np.searchsorted(starts, bounds[1:])
    # A word's hash depends on its own bytes only, so short stretches do, which keeps working arrays small.
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES)))
    words = np.empty(len(starts), np.uint64)
    for a, b in zip(cuts, cuts[1:]):
        begin, end = starts[a], ends[b - 1]
        words[a:b] = SubstringHashes(_LOWER[data[begin:end]]).of(starts[a:b] - begin, ends[a:b] - begin)
    return np.insert(words, last, END), np.concatenate([[0], last + np.arange(1, len(last) + 1)])


def discounts(seen_times: dict[int, int]) -> np.ndarray:
    """What share of a count r stays, at index r up to ``MOST_DISCOUNTED``, by
    Good-Turing from the number of items seen r times; half an occurrence is
    taken where that is undefined or out of range."""
    n = [seen_times.get(r, 0) for r in range(MOST_DISCOUNTED + 2)]
    stays = np.ones(MOST_DISCOUNTED + 1)
    for r in range(1, MOST_DISCOUNTED + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0
        stays[r] = good if 0 < good < 1 else (r - 0.5) / r
    return stays


def discounted(counts: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """Higher counts lose as much as the last discounted one, so that every
    context leaves something for unseen words."""
    lost = MOST_DISCOUNTED * (1 - stays[-1])
    return np.where(counts <= MOST_DISCOUNTED, counts * stays[np.minimum(counts, MOST_DISCOUNTED)], counts - lost)


@dataclass
class WordTable:
    """Common words in hash order, with their counts and probabilities."""

    hashes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    parts: int
    stays: np.ndarray | None = None
    spread_totals: dict[int, float] | None = None
    spread_weights: dict[int, float] | None = None

    def numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in this table, or after its end the place in the
        second result, the hashes of all other words."""
        distinct, home = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        others = distinct[~known]
        at[~known] = len(self.hashes) + np.arange(len(others))
        return at[home], others

    def spread(self) -> np.ndarray:
        """Over how many parts each context is dealt."""
        return np.minimum(self.parts, 1 + self.counts // PART_TOKENS)

    def part_of(self, contexts: np.ndarray, followers: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The part that each pair of ``numbered`` words is dealt to."""
        names = np.concatenate([self.hashes, others])
        part, wide = names[contexts], np.flatnonzero(self.spread() > 1)
        dealt = np.flatnonzero(np.isin(contexts, wide))
        part[dealt] += names[followers[dealt]] % self.spread()[contexts[dealt]].astype(np.uint64)
        return (part % np.uint64(self.parts)).astype(np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the texts marked ``learn``, by the words' hashes."""
    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, home = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        n = np.bincount(home, np.concatenate([n for _, n in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in slices(batches, "text"):
            held.append(np.unique(tokens(part["text"])[0], return_counts=True))
            if sum(len(w) for w, _ in held) > HELD_WORDS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    return docs.where("learn").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers by significance of their bytes, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _pairs(docs: DataFrame, rare: DataFrame, shared: Broadcast[WordTable], scored: bool) -> DataFrame:
    """Each slice of text's distinct pairs, packed and brought together by part:
    context, follower and how often texts to learn from have them. If
    ``scored``, also which of the slice's rows have each pair how often. Rows
    with ``words`` tell a part the probabilities of its rare followers."""
    spec = "part int, contexts binary, followers binary, learned binary, others binary"
    spec += ", slice long, rows int, doc_ids binary, sizes binary, users binary, times binary" if scored else ""
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in map(str.split, spec.split(", "))])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        number = TaskContext.get().partitionId() << 32
        for rows in slices(batches, "text"):
            hashes, bounds = tokens(rows["text"])
            follower, others = words.numbered(hashes)
            context = np.roll(follower, 1)  # a text begins as after an end
            row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            keys, home = np.unique(context << 32 | follower, return_inverse=True)
            contexts, followers = keys >> 32, keys & 0xFFFFFFFF
            learn = rows["learn"].to_numpy(zero_copy_only=False)[row]
            learned = np.bincount(home, learn, minlength=len(keys)).astype(np.uint32)
            part = words.part_of(contexts, followers, others)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(words.parts + 1))
            if scored:
                uses, times = np.unique(home * rows.num_rows + row, return_counts=True)
                first = np.searchsorted(uses, np.arange(len(keys) + 1) * rows.num_rows)
                users = uses % rows.num_rows
                ids = rows["doc_id"].to_numpy(zero_copy_only=False).tobytes()
            out = []
            for p in np.flatnonzero(np.diff(cuts)):
                mine = order[cuts[p]:cuts[p + 1]]
                both = np.concatenate([contexts[mine], followers[mine]])
                far = both >= len(words.hashes)
                own, at = np.unique(both[far] - len(words.hashes), return_inverse=True)
                both[far] = len(words.hashes) + at
                made = [int(p), *map(_packed, (both[:len(mine)], both[len(mine):], learned[mine])), others[own].tobytes()]
                if scored:
                    size = first[mine + 1] - first[mine]
                    at = np.arange(size.sum()) + np.repeat(first[mine] - np.cumsum(size) + size, size)
                    made += [number, rows.num_rows, b"" if out else ids, *map(_packed, (size, users[at], times[at]))]
                out.append(made)
            number += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            part, word, share = (rows[c].to_numpy() for c in ("part", "word", "share"))
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *(pa.array([x.tobytes() for x in np.split(c[order], first[1:])][:len(found)], pa.binary())
                                    for c in (word, share))], ["part", "words", "shares"])

    texts = docs if scored else docs.where("learn")
    told = rare.select("part", "word", "share").mapInArrow(tell, "part int, words binary, shares binary")
    return texts.mapInArrow(pair, spec).unionByName(told, allowMissingColumns=True) \
        .repartitionById(shared.value.parts, F.col("part")).sortWithinPartitions("part")


def _merged(batches: Iterator[pa.RecordBatch], words: WordTable) -> Iterator[tuple]:
    """(packed rows, contexts, followers, counts, shares, home) of each part's
    distinct pairs; ``shares`` are the followers' own probabilities, and
    ``home`` leads to the pairs from those packed."""
    common = len(words.hashes)
    for part in groups(batches, ["part"]):
        told, packed = part.filter(pc.is_valid(part["words"])), part.filter(pc.is_valid(part["contexts"]))
        if not packed.num_rows:
            continue
        others = [np.frombuffer(x, np.uint64) for x in packed["others"].to_pylist()]
        rare, at = np.unique(np.concatenate(others), return_inverse=True)
        begin = np.cumsum([0, *map(len, others[:-1])])

        def numbers(column: str) -> np.ndarray:
            held = [_unpacked(x) for x in packed[column].to_pylist()]
            ids = np.concatenate(held).astype(np.int64)
            far = ids >= common
            ids[far] = common + at[(ids + np.repeat(begin, [*map(len, held)]))[far] - common]
            return ids

        keys, home = np.unique(numbers("contexts") << 32 | numbers("followers"), return_inverse=True)
        learned = np.concatenate([*map(_unpacked, packed["learned"].to_pylist())])
        counts = np.bincount(home, learned, minlength=len(keys)).astype(np.int64)
        contexts, followers = keys >> 32, keys & 0xFFFFFFFF
        shares = np.concatenate([words.shares, np.zeros(len(rare))])
        if told.num_rows:
            names, values = (np.frombuffer(b"".join(told[c].to_pylist()), t) for c, t in (("words", np.uint64), ("shares", np.float64)))
            here = np.isin(names, rare)
            shares[common + np.searchsorted(rare, names[here])] = values[here]
        yield packed, contexts, followers, counts, shares[followers], home


def _learn_pairs(docs: DataFrame, rare: DataFrame, words: WordTable) -> WordTable:
    """Add the pairs' discounts and the backoff weights of contexts dealt to several parts."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    highest = MOST_DISCOUNTED + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        wide = np.flatnonzero(words.spread() > 1)
        for _, contexts, _, counts, shares, _ in _merged(batches, words):
            times, n = np.unique(counts, return_counts=True)
            rows = [(-1, int(r), int(k), 0.0) for r, k in zip(times, n) if 0 < r <= highest]
            for c in np.unique(contexts[np.isin(contexts, wide)]):
                own = (contexts == c) & (counts > 0)
                share = shares[own].sum()
                rows += [(int(c), int(r), int(k), 0.0) for r, k in zip(*np.unique(counts[own], return_counts=True))]
                rows.append((int(c), 0, 0, float(share)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], ["context", "times", "n", "share"])

    found = _pairs(docs, rare, shared, scored=False).mapInArrow(summarise, "context long, times long, n long, share double") \
        .groupBy("context", "times").agg(F.sum("n").alias("n"), F.sum("share").alias("share")).collect()
    stays = discounts({r["times"]: r["n"] for r in found if r["context"] < 0})
    totals, kept, shares = {}, {}, {}
    for r in found:
        if (c := r["context"]) >= 0:
            totals[c] = totals.get(c, 0) + r["times"] * r["n"]
            kept[c] = kept.get(c, 0.0) + (r["n"] * float(discounted(np.array(r["times"]), stays)) if r["times"] else 0.0)
            shares[c] = shares.get(c, 0.0) + r["share"]
    return replace(words, stays=stays, spread_totals=totals, spread_weights={
        c: (1 - kept[c] / totals[c]) / max(1 - shares[c], 1e-12) if totals[c] else 1.0 for c in totals})


def _pair_scores(docs: DataFrame, rare: DataFrame, words: WordTable) -> DataFrame:
    """(doc_id, score): every text's log10 probability."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for part, contexts, _, counts, shares, home in _merged(batches, words):
            places, own = np.unique(contexts, return_inverse=True)
            kept = discounted(counts, words.stays) * (counts > 0)
            total = np.bincount(own, counts)
            left = total - np.bincount(own, kept)
            unseen = 1 - np.bincount(own, shares * (counts > 0))
            weight = np.where(total > 0, left / np.maximum(total, 1) / np.maximum(unseen, 1e-12), 1.0)
            for i in np.flatnonzero(np.isin(places, list(words.spread_totals))):
                total[i], weight[i] = words.spread_totals[places[i]], words.spread_weights[places[i]]
            chance = np.where(counts > 0, kept / np.maximum(total[own], 1), weight[own] * shares)
            logs = np.log10(np.maximum(chance, 1e-300))[home]
            end, out = 0, []
            for r in part.select(["slice", "rows", "doc_ids", "sizes", "users", "times"]).to_pylist():
                size, users, times = (_unpacked(r[c]) for c in ("sizes", "users", "times"))
                value = np.repeat(logs[end:end + len(size)], size) * times
                end += len(size)
                out.append((r["slice"], r["doc_ids"], np.bincount(users, value, minlength=r["rows"]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["slice", "doc_ids", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["slice"]):
            ids = np.frombuffer(max(rows["doc_ids"].to_pylist(), key=len), np.int64)
            sums = np.sum([np.frombuffer(x, np.float64) for x in rows["sums"].to_pylist()], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums)], ["doc_id", "score"])

    return _pairs(docs, rare, shared, scored=True).mapInArrow(score, "slice long, doc_ids binary, sums binary") \
        .repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "doc_id long, score double")


def _word_sums(docs: DataFrame, words: WordTable) -> DataFrame:
    """(doc_id, n_tokens, known, logs, rare, parts): sums over common words, and
    the others one by one, with the part that each one's pair is dealt to."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        logs = np.log10(words.counts + 1.0)
        for rows in slices(batches, "text"):
            hashes, bounds = tokens(rows["text"])
            ids, others = words.numbered(hashes)
            row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            common = ids < len(words.hashes)
            known = np.bincount(row[common], minlength=rows.num_rows)
            sums = np.bincount(row[common], logs[ids[common]], minlength=rows.num_rows)
            rare = pa.array(np.searchsorted(row[~common], np.arange(rows.num_rows + 1)), pa.int32())
            parts = words.part_of(np.roll(ids, 1)[~common], ids[~common], others)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.diff(bounds)), pa.array(known), pa.array(sums, pa.float64()),
                 *(pa.ListArray.from_arrays(rare, pa.array(x)) for x in (hashes[~common].view(np.int64), parts))],
                ["doc_id", "n_tokens", "known", "logs", "rare", "parts"])

    return docs.mapInArrow(look_up, "doc_id long, n_tokens long, known long, logs double, rare array<long>, parts array<int>")


def score_texts(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``docs``: doc_id, text and ``learn``, true for texts to learn from; other
    columns are ignored. ``score`` is the text's log10 probability under the
    model, its end included, ``base_score`` the same under word frequencies
    with one added to each. Null and empty texts are just an end; a null
    ``learn`` counts as false. Rows with one doc_id, or none, are taken for
    copies of one document and give one row. ``common_words`` bounds how many
    words each task holds in memory; results don't depend on it.
    """
    spark, none = docs.sparkSession, -(2**63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("doc_id"), "text",
                       F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = materialize(word_counts(docs), "word_counts")
    times = {r["n"]: r["types"] for r in counts.groupBy("n").agg(F.count("*").alias("types")).collect()}
    total, types = sum(n * k for n, k in times.items()), sum(times.values())
    # The least count at which at most ``common_words`` words are as frequent.
    reach = np.cumsum([times[n] for n in sorted(times, reverse=True)])
    least = sorted(times, reverse=True)[fit - 1] if (fit := int((reach <= common_words).sum())) else max(times, default=0) + 1
    common = counts.where(F.col("n") >= least).toArrow()
    hashes, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(hashes)
    stays = discounts(times)
    shares = discounted(n[order], stays) / max(total, 1)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = WordTable(hashes[order], n[order], shares, 1 + size // PART_BYTES)

    # A rare word's own probability; words never seen get what the discounts leave.
    left = 1 - sum(k * float(discounted(np.array(r), stays)) for r, k in times.items()) / max(total, 1)
    seen = F.coalesce("n", F.lit(0))
    stay = F.element_at(F.array(*map(F.lit, map(float, stays))), (F.least(seen, F.lit(MOST_DISCOUNTED)) + 1).cast("int"))
    lost = float(MOST_DISCOUNTED * (1 - stays[-1]))
    chance: Column = F.when(seen == 0, left).when(seen <= MOST_DISCOUNTED, seen * stay / max(total, 1)).otherwise((seen - lost) / max(total, 1))
    sums = materialize(_word_sums(docs, words), "word_sums")
    rare = materialize(sums.select("doc_id", F.explode(F.arrays_zip("rare", "parts")).alias("one")).select(
        "doc_id", F.col("one.rare").alias("word"), F.col("one.parts").alias("part")).join(
        counts.where(F.col("n") < least), "word", "left").select("doc_id", "part", "word", seen.alias("n"), chance.alias("share")), "rare_words")
    no_sums = [F.lit(0).alias("copies"), F.lit(0).alias("n_tokens")]
    looked_up = rare.select("doc_id", *no_sums, (F.col("n") > 0).cast("long").alias("known"), F.log10(F.col("n") + 1.0).alias("logs"), F.lit(0.0).alias("score"))
    plain = sums.select("doc_id", F.lit(1).alias("copies"), "n_tokens", "known", "logs", F.lit(0.0).alias("score"))
    pairs = _pair_scores(docs, rare, _learn_pairs(docs, rare, words)).select(
        "doc_id", *no_sums, F.lit(0).alias("known"), F.lit(0.0).alias("logs"), "score")
    added = plain.unionByName(looked_up).unionByName(pairs).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("copies", "n_tokens", "known", "logs", "score")))
    tokens_each = (F.col("n_tokens") / F.col("copies")).cast("long")
    return added.select(
        F.when(F.col("doc_id") != none, F.col("doc_id")).alias("doc_id"), tokens_each.alias("n_tokens"),
        (F.col("known") / F.col("copies")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") / F.col("copies") - tokens_each * float(np.log10(total + types + 1))).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))
