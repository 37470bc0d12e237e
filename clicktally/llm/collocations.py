"""Phrases whose words occur together more often than their parts explain.

Counting goes through weighted acyclic automata (``Automaton``) that map
phrases of one to three words to their counts:

1. every task counts the phrases of its texts, sorts them and builds automata
   from them, one per language and prefix range;
2. the automata of a range are united, adding up their weights; phrases below
   the lowest count are left out, and with them nothing that a kept phrase
   needs, for no phrase is more frequent than its parts;
3. each range asks for the parts of its phrases with an automaton of requests,
   which the ranges that hold the parts compose with their counts.  A request
   for two words also carries the count of the longest phrase around them.

The borders between ranges come from a sample of the texts; they only balance
the work.  Very large corpora also split each range by a hash of the phrase.

Defined cases: null and empty texts have no words; a null language is ``und``;
repeated rows count each time; without phrases the result is empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.columns import pieces
from clicktally.workspace import discard, fresh_dir, shared_dir

UNKNOWN_LANGUAGE = "und"
LOWEST_COUNT = 10
#: Drop a phrase if a longer one around it has this share of its count, in percent.
COVERED_PERCENT = 50
#: Words that a task counts at a time, and steps in which it takes long texts.
HELD_WORDS, STEP = 2_000_000, 500_000
#: Text bytes behind a range; further borders than ``MOST_BORDERS`` are hashed.
RANGE_BYTES, SAMPLE_BYTES, MOST_BORDERS = 8 << 20, 4 << 20, 20_000
#: A phrase is one number: three word numbers of 21 bits, 0 for none.
BITS = 21
SHIFTS = (2 * BITS, BITS, 0)
MOST_WORDS = (1 << BITS) - 2
WEIGHT_BITS = 42
#: A-Z in lower case, tabs as spaces, and every byte that ends a piece as a full stop.
PIECE_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 9 else 0x2E if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
AUTOMATON = "words binary, roots binary, pairs binary, pair_sizes binary, triples binary, triple_sizes binary"


def split_words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, with a full stop between pieces and at the end."""
    return (text.translate(PIECE_BYTES).replace(b".", b" . ") + b" .").split()


def with_prefixes(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted phrases and their weights, with all missing prefixes at weight 0."""
    every = np.unique(np.concatenate([codes, codes >> BITS << BITS, codes >> 2 * BITS << 2 * BITS]))
    weights = np.zeros(len(every), np.int64)
    weights[np.searchsorted(every, codes)] = n
    return every, weights


def shared(arcs: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes, np.ndarray]:
    """Distinct states, their sizes, and the state of each run of ``sizes`` rows of ``arcs``."""
    raw, row = arcs.tobytes(), 8 * arcs.shape[1]
    ends = (np.cumsum(sizes) * row).tolist()
    register: dict[bytes, int] = {}
    states = [register.setdefault(raw[a:b], len(register)) for a, b in zip([0, *ends], ends)]
    lengths = np.fromiter(map(len, register), np.int64, len(register)) // row
    return b"".join(register), lengths.tobytes(), np.array(states, np.int64)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Automaton:
    """Phrases of up to three words with a weight each, as states that share their continuations.

    An arc holds a word's number and a weight; arcs to a further state also
    its number.  Equal states, such as all that are only followed by the same
    word once, are stored once.
    """

    @staticmethod
    def build(words: list[bytes], codes: np.ndarray, n: np.ndarray) -> dict:
        """From phrases sorted by their word numbers, which count from 1 in ``words``."""
        codes, n = with_prefixes(codes, n)
        second, third = codes >> BITS & MOST_WORDS + 1, codes & MOST_WORDS + 1
        depth = (second > 0).astype(np.int8) + (third > 0)
        label = np.where(depth == 0, codes >> 2 * BITS, np.where(depth == 1, second, third))
        used, label = np.unique(label, return_inverse=True)
        arcs = label << WEIGHT_BITS | n
        following = lambda level: np.bincount((np.cumsum(depth == level) - 1)[depth == level + 1], minlength=(depth == level).sum())
        triples, triple_sizes, to = shared(arcs[depth == 2, None], following(1))
        pairs, pair_sizes, first = shared(np.stack([arcs[depth == 1], to], axis=1), following(0))
        roots = np.stack([arcs[depth == 0], first], axis=1).tobytes()
        names = b" ".join([words[i - 1] for i in used.tolist()])
        return dict(words=names, roots=roots, pairs=pairs, pair_sizes=pair_sizes, triples=triples, triple_sizes=triple_sizes)

    @staticmethod
    def phrases(automaton: dict, numbers: defaultdict) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (three rows, 0 for none) by ``numbers``, and weights, of all phrases."""
        read = lambda name, width=1: np.frombuffer(automaton[name], np.int64).reshape(-1, width)
        number = np.array([numbers[w] for w in automaton["words"].split(b" ")], np.int32)
        levels, above = [], np.zeros((0, 1), np.int32)
        arcs = read("roots", 2)
        for states, sizes in (("pairs", "pair_sizes"), ("triples", "triple_sizes"), (None, None)):
            label = number[arcs[:, 0] >> WEIGHT_BITS]
            path = np.vstack([above, label]) if len(above) else label[None]
            levels.append((np.pad(path, ((0, 3 - len(path)), (0, 0))), arcs[:, 0] & (1 << WEIGHT_BITS) - 1))
            if states:
                size = read(sizes)[:, 0]
                start, count = (np.cumsum(size) - size)[arcs[:, 1]], size[arcs[:, 1]]
                above = np.repeat(path, count, axis=1)
                arcs = read(states, 2 if states == "pairs" else 1)[runs(start, count)]
        return np.hstack([p for p, _ in levels]), np.concatenate([n for _, n in levels])


def packed(paths: np.ndarray) -> np.ndarray:
    """Phrases as single numbers."""
    return sum(row.astype(np.int64) << shift for row, shift in zip(paths, SHIFTS))


def summed(codes: np.ndarray, n: np.ndarray, how: np.ufunc = np.add) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases, sorted, with their weights added up (or the largest)."""
    if not len(codes):
        return codes, n
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], n[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], how.reduceat(n, first)


def numbering() -> defaultdict[bytes, int]:
    """Numbers words from 1 as they come."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
    return numbers


class Cuts:
    """Deals phrases to ranges, alike in every task."""

    def __init__(self, borders: dict[str, list[tuple[bytes, ...]]], slices: int):
        self.borders, self.slices = borders, slices

    def __call__(self, lang: str, words: list[bytes], codes: np.ndarray, n: np.ndarray) -> Iterator[dict]:
        """Automata of the ranges that phrases of ``words``, sorted alike, fall in."""
        edges = [0, *np.searchsorted(codes, [self._first(words, b) for b in self.borders.get(lang, ())]).tolist(), len(codes)]
        if self.slices > 1:
            hashes = np.array([0, *map(zlib.crc32, words)])
            parts = [hashes[codes >> shift & MOST_WORDS + 1] for shift in SHIFTS]
            slices = (parts[0] * 31 + parts[1] * 17 + parts[2]) % self.slices
        for i, (start, stop) in enumerate(zip(edges, edges[1:])):
            for part in range(self.slices if stop > start else 0):
                own = slice(start, stop) if self.slices == 1 else start + np.flatnonzero(slices[start:stop] == part)
                if len(codes[own]):
                    yield {"lang": lang, "part": i * self.slices + part, **Automaton.build(words, codes[own], n[own])}

    @staticmethod
    def _first(words: list[bytes], border: tuple[bytes, ...]) -> int:
        """The lowest number that a phrase from ``border`` on can have."""
        code = 0
        for word, shift in zip(border, SHIFTS):
            at = bisect_left(words, word)
            code |= at + 1 << shift
            if at == len(words) or words[at] != word:
                break
        return code


class Held:
    """The texts of one language that a task has not counted yet."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.numbers[b"."]  # 0: the end of a piece
        self.texts: list[tuple[np.ndarray, int]] = []

    def add(self, words: list[bytes], size: int) -> None:
        """Notes the first ``size`` words; those after them only end phrases."""
        self.texts.append((np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)), size))

    def counts(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Sorted words, sorted phrases, and how often each occurs."""
        words = sorted(w for w in self.numbers if w != b".")
        number = np.zeros(len(self.numbers), np.int64)
        number[[self.numbers[w] for w in words]] = np.arange(1, len(words) + 1)
        found = []
        for text, size in self.texts:
            text = np.append(number[text], (0, 0))
            one, two, three = text[:size], text[1 : size + 1], text[2 : size + 2]
            two = np.where(one > 0, two, 0)
            found.append(one[one > 0] << SHIFTS[0])
            found.append((one << SHIFTS[0] | two << SHIFTS[1])[two > 0])
            whole = (two > 0) & (three > 0)
            found.append((one << SHIFTS[0] | two << SHIFTS[1] | three)[whole])
        self.texts.clear()
        return words, *np.unique(np.concatenate(found), return_counts=True)


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


SHARD = pa.schema([("lang", pa.string()), ("part", pa.int32()), *((c.split()[0], pa.binary()) for c in AUTOMATON.split(", "))])
COUNTS = SHARD.append(pa.field("total", pa.int64()))
ASKED = SHARD.append(pa.field("asker", pa.int32()))
SCORED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), *((c, pa.int64()) for c in ("a", "l", "r", "score"))])


def ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def counted(cuts: Cuts):
    """Automata of the phrases of each task's texts (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Held] = defaultdict(Held)
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                for row in cuts(lang, *held.pop(lang).counts()):
                    yield batch_of([row], SHARD)

        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                by_lang: defaultdict[str, list[bytes]] = defaultdict(list)
                for lang, text in zip(batch["lang"].slice(done, len(texts)).to_pylist(), texts.cast(pa.binary()).to_pylist()):
                    by_lang[lang].append(text or b"")
                done += len(texts)
                for lang, own in by_lang.items():
                    words = split_words(b".".join(own))
                    for start in range(0, len(words), STEP):
                        new = min(STEP, len(words) - start)
                        held[lang].add(words[start : start + new + 2], new)
                        size += new
                        if size >= HELD_WORDS or len(held[lang].numbers) >= MOST_WORDS - STEP - 2:
                            yield from flush()
                            size = 0
        yield from flush()

    return run


def united(key: tuple, shards: pa.Table) -> pa.Table:
    """The counts of one range, without rare phrases; ``total`` has all its single words."""
    lang, part = (k.as_py() for k in key)
    numbers = numbering()
    parts = [Automaton.phrases(shard, numbers) for shard in shards.to_pylist()]
    paths, n = np.hstack([p for p, _ in parts]), np.concatenate([n for _, n in parts])
    total = int(n[paths[1] == 0].sum())
    # A word that is rare in all of these phrases is in none that stays; few words are left to number.
    seen = sum(np.bincount(row, n, len(numbers) + 1) for row in paths)
    seen[0] = LOWEST_COUNT
    keep = (seen[paths] >= LOWEST_COUNT).all(axis=0)
    paths, n = paths[:, keep], n[keep]
    names = list(numbers)
    words = sorted((names[i - 1], i) for i in np.unique(paths).tolist() if i)
    number = np.zeros(len(names) + 1, np.int64)
    number[[i for _, i in words]] = np.arange(1, len(words) + 1)
    codes, n = summed(packed(number[paths]), n)
    keep = n >= LOWEST_COUNT
    row = {"lang": lang, "part": part, "total": total}
    if keep.any():
        row |= Automaton.build([w for w, _ in words], codes[keep], n[keep])
    return pa.Table.from_pylist([row], COUNTS)


def own_phrases(counts: dict, numbers: defaultdict) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and counts of the phrases of a range, sorted by ``packed``."""
    if counts["words"] is None:
        return np.zeros((3, 0), np.int32), np.zeros(0, np.int64)
    paths, n = Automaton.phrases(counts, numbers)
    order = np.argsort(packed(paths))
    return paths[:, order][:, n[order] > 0], n[order][n[order] > 0]


def requests(cuts: Cuts):
    """Automata of the parts that each range needs; two words weigh as much as the longest phrase around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = numbering()
                (one, two, three), n = own_phrases(row, numbers)
                if not two.any():
                    continue
                words = sorted(numbers)
                number = np.zeros(len(words) + 1, np.int64)
                number[[numbers[w] for w in words]] = np.arange(1, len(words) + 1)
                one, two, three = number[one], number[two], number[three]
                pair, whole = (two > 0) & (three == 0), three > 0
                single = np.concatenate([one[two > 0], two[pair], three[whole]]) << SHIFTS[0]
                double = np.concatenate([(one << SHIFTS[0] | two << SHIFTS[1])[whole], (two << SHIFTS[0] | three << SHIFTS[1])[whole]])
                codes, weights = summed(np.concatenate([single, double]), np.concatenate([np.zeros_like(single), n[whole], n[whole]]), np.maximum)
                for asked in cuts(row["lang"], words, codes, weights):
                    yield batch_of([asked | {"asker": row["part"]}], ASKED)

    return run


def composed(key: tuple, counts: pa.Table, asked: pa.Table) -> pa.Table:
    """Answers each request with the counts of its phrases; a row to the range itself (asker null) has the covered ones."""
    lang, part = (k.as_py() for k in key)
    rows, numbers = [], numbering()
    if len(counts):
        paths, n = own_phrases(counts.to_pylist()[0], numbers)
        codes, covered = packed(paths), np.zeros(len(n), bool)
        for request in asked.to_pylist():
            wanted, longest = Automaton.phrases(request, numbers)
            wanted, longest = summed(packed(wanted), longest)
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            known = codes[at] == wanted if len(codes) else np.zeros(len(wanted), bool)
            at, longest = at[known], longest[known]
            covered[at] |= (100 * longest >= COVERED_PERCENT * n[at]) & (longest > 0)
            if len(at):
                rows.append({"lang": lang, "part": request["asker"], "asker": part, **Automaton.build(list(numbers), codes[at], n[at])})
        if covered.any():
            rows.append({"lang": lang, "part": part, **Automaton.build(list(numbers), codes[covered], n[covered])})
    return pa.Table.from_pylist(rows, ASKED)


def scored(key: tuple, counts: pa.Table, answers: pa.Table) -> pa.Table:
    """Phrases of a range with the counts of their parts and their lowest score over all cuts."""
    lang, rows, numbers = key[0].as_py(), [], numbering()
    if len(counts) and len(answers):
        paths, n = own_phrases(counts.to_pylist()[0], numbers)
        known, covered = {}, set()
        for answer in answers.to_pylist():
            found, weights = Automaton.phrases(answer, numbers)
            found, weights = packed(found)[weights > 0].tolist(), weights[weights > 0].tolist()
            if answer["asker"] is None:
                covered.update(found)
            else:
                known.update(zip(found, weights))
        names = ["", *(w.decode() for w in numbers)]
        code = lambda *words: sum(w << shift for w, shift in zip(words, SHIFTS))
        for (one, two, three), a in zip(paths.T.tolist(), n.tolist()):
            if not two or code(one, two, three) in covered:
                continue
            words = (one, two, three) if three else (one, two)
            cuts = [(known[code(*words[:k])], known[code(*words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append({"lang": lang, "phrase": " ".join(names[w] for w in words), "a": a, "l": l, "r": r, "score": score})
    return pa.Table.from_pylist(rows, SCORED)


def ranges(texts: DataFrame) -> Cuts:
    """Ranges of about equal numbers of phrases, by a sample of the texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // RANGE_BYTES) + 1
    borders: defaultdict[str, list[tuple[bytes, ...]]] = defaultdict(list)
    if parts > 1:
        held = min(parts, MOST_BORDERS)
        share = SAMPLE_BYTES * max(1, held // 1000) / size
        starts = []
        for row in texts.where(F.rand(0) < share).collect():
            words = split_words((row["text"] or "").encode())
            for start, word in enumerate(words):
                phrase = words[start : start + 3]
                if word != b".":
                    starts.append((row["lang"], *(phrase[: phrase.index(b".")] if b"." in phrase else phrase)))
        starts.sort()
        for lang, *phrase in starts[:: len(starts) // held + 1][1:]:
            if tuple(phrase) not in borders[lang][-1:]:
                borders[lang].append(tuple(phrase))
    return Cuts(dict(borders), -(-parts // MOST_BORDERS))


def collocations(texts: DataFrame, most: int = 2_000) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``texts`` (lang, text).

    Returns lang, rank, phrase, a (its count), l and r (those of the parts at
    its weakest cut), n (all words of the language) and score, in millionths
    of a * a / (l * r).
    """
    spark = texts.sparkSession
    shared_dir(spark)
    texts = texts.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    cuts, path, key = ranges(texts), fresh_dir(spark, "phrase-counts"), ("lang", "part")
    texts.mapInArrow(counted(cuts), ddl(SHARD)).groupBy(*key).applyInArrow(united, ddl(COUNTS)).write.parquet(path)
    counts = spark.read.schema(ddl(COUNTS)).parquet(path)
    together = lambda other: counts.groupBy(*key).cogroup(other.groupBy(*key))
    answers = together(counts.mapInArrow(requests(cuts), ddl(ASKED))).applyInArrow(composed, ddl(ASKED))
    phrases = together(answers).applyInArrow(scored, ddl(SCORED))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.groupBy("lang").agg(F.sum("total").alias("n"))
    best = phrases.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang")
    best = best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint()
    discard(spark, path)
    return best
