"""Phrases whose words stand together more often than chance would have it, counted in tries.

A task counts phrases in a shallow trie of word ids whose leaves are hash
containers. A container that grows too large bursts into one for each second
word. A trie that is full is spilled: its subtrees leave as sorted runs, which
are merged for each prefix of a phrase.

No phrase is more frequent than any part of it. Hashes of words, pairs and
longer phrases are therefore counted first, each among those whose parts are
frequent; they leave a filter of fixed size, and the tries count what passes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store, text_groups
from lyricstar.llm.word_hashes import BASE, hash_words, mix

PHRASE_WORDS = 5
OCCURRENCES = 100
PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"
#: Bytes that end a piece of text, which no phrase crosses, and bytes of words.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~PIECE_END
WORD[[0x20, 0x09]] = False
#: Phrases in a container before it bursts, and in a whole trie before it is spilled.
CONTAINER_PHRASES = 1 << 12
TRIE_PHRASES = 1 << 19
#: Bits of the filter that holds the frequent phrases. A full filter lets all phrases be counted.
FILTER_BITS = 26


class PhraseTrie:
    """Counts of phrases, which are tuples of word ids."""

    def __init__(self) -> None:
        self._containers: dict[tuple[int, ...], dict[tuple[int, ...], int]] = {}
        self._burst: set[int] = set()
        self._held = 0

    @property
    def full(self) -> bool:
        return self._held >= TRIE_PHRASES

    def add(self, phrases: list[tuple[int, ...]], counts: list[int]) -> None:
        containers, burst = self._containers, self._burst
        for phrase, n in zip(phrases, counts, strict=True):
            path = phrase[: 2 if phrase[0] in burst else 1]
            held = containers.setdefault(path, {})
            before = len(held)
            held[phrase] = held.get(phrase, 0) + n
            self._held += len(held) - before
            if len(held) > CONTAINER_PHRASES and len(path) == 1:
                burst.add(phrase[0])
                for longer, m in containers.pop(path).items():
                    containers.setdefault(longer[:2], {})[longer] = m

    def spill(self) -> Iterator[tuple[list[tuple[int, ...]], list[int]]]:
        """Every subtree's phrases in order, with their counts; the trie is empty afterwards."""
        phrases: list[tuple[int, ...]] = []
        counts: list[int] = []
        for path in sorted(self._containers):
            held = self._containers[path]
            run = sorted(held)
            phrases += run
            counts += [held[p] for p in run]
            if len(phrases) >= CONTAINER_PHRASES:
                yield phrases, counts
                phrases, counts = [], []
        if phrases:
            yield phrases, counts
        self.__init__()


def phrase_ids(words: list[np.ndarray]) -> np.ndarray:
    """One id per phrase, from the ids of its first words, second words and so on."""
    out = np.full(len(words[0]), len(words), np.uint64)
    for ids in words:
        out = out * np.uint64(BASE) + ids
    return mix(out)


def _passes(seen: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slots = ids & np.uint64((1 << FILTER_BITS) - 1)
    return (seen[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Words:
    """The words of some texts and the phrases that they make."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        hashes, self.starts, self.ends, bounds = hash_words(texts, WORD)
        self.texts, self.languages = texts, languages
        self.row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        salts = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
        self.ids = mix(hashes ^ np.array([salts[name] for name in languages], np.uint64)[self.row])

    def _together(self) -> np.ndarray:
        """Which words have their next one in the same piece of text."""
        ends = np.flatnonzero(PIECE_END[np.frombuffer(b"\n".join(self.texts), np.uint8)])
        begins = np.cumsum([0] + [len(t) + 1 for t in self.texts[:-1]])
        return np.diff(np.searchsorted(ends, self.starts + begins[self.row])) == 0

    def phrases(self, longest: int, seen: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The places and ids of phrases, for each length up to ``longest``.

        Phrases of up to ``known`` words must pass the filter ``seen``, and so
        must all parts of longer ones.
        """
        whole = np.ones(len(self.ids), bool)
        for length in range(1, min(longest, len(self.ids)) + 1):
            if length > 1:
                whole = whole[:-1] & whole[1:]
            if length == 2:
                whole &= self._together()
            places = np.flatnonzero(whole)
            ids = phrase_ids([self.ids[places + k] for k in range(length)])
            if length <= known:
                passed = _passes(seen, ids)
                whole[places[~passed]] = False
                places, ids = places[passed], ids[passed]
            yield length, places, ids

    def word(self, place: int) -> bytes:
        return self.texts[self.row[place]][self.starts[place] : self.ends[place]].lower()


def _frequent(docs: DataFrame, lengths: range, seen: np.ndarray | None, least: int) -> np.ndarray:
    """A filter of FILTER_BITS bits with the ids of frequent phrases of ``lengths`` words; ``seen`` has the shorter ones.

    Ids are counted by their lower 32 bits, which halves what is shuffled. Phrases
    that share them only let each other through the filter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seen)  # 8 MB at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            words = _Words(texts, batch.column("lang").to_pylist())
            for length, _, ids in words.phrases(lengths[-1], shared.value, lengths[0] - 1):
                if length in lengths:
                    ids, counts = np.unique(ids.astype(np.uint32), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int32)), pa.array(counts)], ["phrase", "n"])

    slot = F.col("phrase").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    counted = docs.mapInArrow(count, "phrase int, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    parts = (
        counted.where(F.col("n") >= least).select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(0x7FFF))).alias("bits"))
        .collect()  # at most 2,048 parts of 4 kB
    )
    out = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in parts:
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) of all phrases in ``docs`` (lang, text) that occur ``least`` times or more.

    Words are phrases of one word, and the empty phrase counts all words of a language.
    """
    seen = _frequent(docs, range(1, 2), None, least)
    for lengths in (range(2, 3), range(3, 4), range(4, PHRASE_WORDS + 1)):
        seen = seen | _frequent(docs, lengths, seen, least)
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("prefix", pa.int64()), ("phrase", pa.string()), ("n", pa.int64())])

        def spilled() -> Iterator[pa.RecordBatch]:
            for phrases, counts in trie.spill():
                prefixes = np.array([(p * 2)[:2] for p in phrases], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[p[0]][0] for p in phrases], pa.string()),
                     pa.array(phrase_ids(list(prefixes.T)).view(np.int64)),
                     pa.array([b" ".join(names[w][1] for w in p) for p in phrases], pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64())],
                    schema=schema,
                )
            names.clear()

        trie, names, totals = PhraseTrie(), {}, {}
        for batch, texts in text_groups(batches):
            languages = batch.column("lang").to_pylist()
            words = _Words(texts, languages)
            for row, n in enumerate(np.bincount(words.row, minlength=len(texts)).tolist()):
                totals[languages[row]] = totals.get(languages[row], 0) + n
            distinct, which = np.unique(words.ids, return_inverse=True)
            numbers = np.array(distinct.tolist(), object)  # all phrases with a word share one Python number for it
            for length, places, ids in words.phrases(PHRASE_WORDS, shared.value, PHRASE_WORDS):
                _, first, counts = np.unique(ids, return_index=True, return_counts=True)
                places = places[first]
                phrases = list(zip(*(numbers[which[places + k]].tolist() for k in range(length)), strict=True))
                if length == 1:
                    names.update(
                        (w, (languages[words.row[at]], words.word(at)))
                        for (w,), at in zip(phrases, places.tolist(), strict=True) if w not in names
                    )
                trie.add(phrases, counts.tolist())
            if trie.full:
                yield from spilled()
        yield from spilled()
        yield pa.RecordBatch.from_pylist(
            [{"lang": name, "prefix": 0, "phrase": "", "n": n} for name, n in totals.items() if n], schema=schema
        )

    runs = docs.mapInArrow(count, "lang string, prefix long, phrase string, n long")
    merged = runs.groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def _first_by(rows: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``, chosen in parts first so that no task sorts a whole group."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    rows = rows.withColumn("rank", place).where(F.col("rank") <= k).drop("rank", "part")
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = OCCURRENCES, k: int = PHRASES
) -> DataFrame:
    """The ``k`` phrases of each language that are least explained by their parts.

    Words are runs of characters other than space and tab, A-Z in lower case;
    phrases of 2 to PHRASE_WORDS words don't cross ``.,;:!?`` or line ends and
    occur at least ``least`` times. Cutting a phrase in two gives the score
    1000 * a * n / (l * r), rounded down: a, l and r count the phrase and its
    two parts, n all words of the language. The cut with the lowest score
    counts (equal ones: the first). A phrase that stands in a longer one each
    time it occurs is left out.

    Columns: ``lang_col``; ``rank`` from 1, by score, then a, both falling,
    then phrase; ``phrase``; ``a``, ``l``, ``r``, ``n``; ``score``.

    Null texts are empty. Rows without a language share one named 'und'. An
    empty table gives an empty table.
    """
    docs = docs.select(
        F.coalesce(column(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        column(text_col).cast("string").alias("text"),
    )
    counted = store(frequent_phrases(docs, least))
    words = F.split("phrase", " ")
    whole = counted.where("phrase like '% %'").withColumnRenamed("n", "a").withColumn("words", words)
    totals = counted.where("phrase = ''").select("lang", "n")

    def part(name: str, count: str) -> DataFrame:
        return counted.where("phrase != ''").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at")).select(
        "lang", "phrase", "a", "at",
        F.array_join(F.slice("words", F.lit(1), F.col("at")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("at") + 1, F.size("words")), " ").alias("right"),
    )
    # Counts as decimals: products of three of them may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "at", "l", "r")).alias("cut"))
    )
    # Whatever stands in a longer phrase each time also does in one that is a single word longer.
    inner = whole.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), F.size("words") - 1), " "),
        F.array_join(F.slice("words", F.lit(2), F.size("words") - 1), " "),
    )).alias("phrase")).distinct()
    free = scored.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
    best = _first_by(free, "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], k)
    return best.select(
        F.col("lang").alias(lang_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations in each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
