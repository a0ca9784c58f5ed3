"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct five-word shingles. One permutation
of the shingle hashes gives two signature values, its minimum and its
maximum, so a signature takes half the hash evaluations of plain MinHash and
its estimate of the similarity varies less. Two permutations make a band of
four values; documents that agree in a band are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import broadcast_few, column, read_table, store, text_groups
from lyricstar.llm.components import connected_components
from lyricstar.llm.word_hashes import NOT_SPACE, hash_runs, hash_words, mix

SHINGLE_WORDS = 5
#: Per cent of the union that the intersection must hold.
SIMILARITY = 75
#: A pair with a similarity of 0.75 shares 15 of these bands on average.
BANDS = 48
#: Shingles and documents in one block, on average; two blocks are compared at a time.
BLOCK_SHINGLES = 100_000
BLOCK_DOCUMENTS = 1_000


def _shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts under five words have one shingle."""
    words, _, _, bounds = hash_words(texts, NOT_SPACE)
    runs = hash_runs(words, SHINGLE_WORDS)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(runs[begin : end - SHINGLE_WORDS + 1])
        else:
            yield hash_runs(words[begin:end], end - begin) if end > begin else runs[:0]


def band_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One key per band, from the minimum and maximum of two permutations each."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for k in range(0, len(shingles), 4096):
        hashed = shingles[k : k + 4096, None] * multipliers
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    values = mix(low) + np.uint64(3) * mix(high)
    return mix(mix(values[0::2]) + values[1::2] + np.arange(len(values) // 2, dtype=np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, set_1, set_2, bands) of ``docs`` (id, text); equal sets have equal set_1 and set_2."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch, texts in text_groups(batches):
            counts, prints, bands = [], [], []
            for s in _shingle_sets(texts):
                counts.append(len(s))
                prints.append((mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64)))
                bands.append(band_keys(s, multipliers).view(np.int64) if len(s) else None)
            both = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_1", "set_2", "bands"],
            )

    return docs.select("id", "text").mapInArrow(
        sign, "id long, n_shingles long, set_1 long, set_2 long, bands array<long>"
    )


def _common(x: np.ndarray, x_rows: np.ndarray, y: np.ndarray, y_rows: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many values each set in x shares with each set in y, from values and the sets that hold them."""
    order, other = np.argsort(x), np.argsort(y)
    x, x_rows, y, y_rows = x[order], x_rows[order], y[other], y_rows[other]
    values = np.intersect1d(x, y)
    counts = np.zeros(shape)
    for k in range(0, len(values), 2048):
        part = values[k : k + 2048]
        held = []
        for z, rows, n in ((x, x_rows, shape[0]), (y, y_rows, shape[1])):
            begin, end = np.searchsorted(z, part[0]), np.searchsorted(z, part[-1], side="right")
            at = np.searchsorted(part, z[begin:end])
            hit = part[at] == z[begin:end]
            held.append(np.zeros((n, len(part)), np.float32))
            held[-1][rows[begin:end][hit], at[hit]] = 1
        counts += held[0] @ held[1].T
    return counts


def _links_between(blocks: DataFrame) -> DataFrame:
    """Similar documents of different components in pairs of blocks (x, y), stored: (a, b)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, components, sizes, values, rows = [], [], [], [], []
                for block in (batch.column(c)[k].values for c in range(2)):
                    sets = list(_shingle_sets(block.field("text").cast(pa.binary()).to_pylist()))
                    sizes.append(np.array([len(s) for s in sets]))
                    values.append(np.concatenate(sets))
                    rows.append(np.repeat(np.arange(len(sets)), sizes[-1]))
                    ids.append(block.field("id").to_numpy())
                    components.append(block.field("component").to_numpy())
                common = _common(values[0], rows[0], values[1], rows[1], (len(ids[0]), len(ids[1])))
                union = sizes[0][:, None] + sizes[1] - common
                x, y = np.nonzero((100 * common >= SIMILARITY * union) & (components[0][:, None] != components[1]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[0][x]), pa.array(ids[1][y])], ["a", "b"])

    # Every row holds the texts of two blocks. Sent by thousands, as rows are, they would fill an executor's memory.
    conf, setting = blocks.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(setting)
    conf.set(setting, "1")
    try:
        return store(blocks.select("x", "y").mapInArrow(compare, "a long, b long").distinct())
    finally:
        conf.set(setting, usual)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough.

    Texts travel to the comparison, not sets: they take less than half the space of hashes.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            others = batch.column(2).cast(pa.binary()).to_pylist()
            similar = []
            for x, y in zip(_shingle_sets(others), _shingle_sets(texts), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    texts = store(docs.join(broadcast_few(store(wanted)), "id", "left_semi"))
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")
    )


def _block_pairs(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of blocks (x, y) of texts that cover every pair of documents in one band of ``placed``.

    Each document has one home, its fullest band, so that its text is stored
    once, and two blocks meet once, however many bands they share.
    """
    sizes = placed.groupBy("band").agg(F.count("*").alias("size"))
    homes = placed.join(sizes, "band").groupBy("id", "n", "component").agg(F.max(F.struct("size", "band")).alias("home"))
    homes = homes.select("id", "n", "component", F.col("home.band").alias("home"))
    parts = homes.groupBy("home").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("parts")
    )
    homes = store(
        homes.join(parts, "home")
        .select("id", "component", F.struct("home", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")).alias("block"))
    )
    blocks = store(
        docs.join(broadcast_few(homes), "id").groupBy("block").agg(F.collect_list(F.struct("id", "component", "text")).alias("texts"))
    )
    present = store(placed.select("band", "id").join(homes, "id").select("band", "block").distinct())
    meeting = (
        present.withColumnRenamed("block", "p").join(present.withColumnRenamed("block", "q"), "band")
        .where("p <= q").select("p", "q").distinct()
    )
    return meeting.join(blocks.select(F.col("block").alias("p"), F.col("texts").alias("x")), "p").join(
        blocks.select(F.col("block").alias("q"), F.col("texts").alias("y")), "q"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near duplicates: one row per document.

    Columns: ``id_col``; ``n_shingles``, the size of the document's set;
    ``component_id``, the smallest id that the document reaches over links of
    similar documents, itself included; ``kept``, whether that is its own id.

    Documents with equal sets are taken together first, so that any number of
    copies costs one comparison. In each band, every document is compared with
    that one there which shares the most bands with others. Where a band then
    still holds documents of several components, their full sets are compared
    in blocks, so that only links become rows.

    A null text is empty, and an empty text is linked with nothing. Rows that
    share an id are one node: each keeps its own set and the links hold for
    the id. A row with a null id has no links, a null component and is kept.
    """
    docs = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text"))
    signed = store(signatures(docs))
    filled = signed.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("set_1", "set_2").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min("n_shingles").alias("n")
    )
    copies = filled.join(classes.where("first_id < last_id"), ["set_1", "set_2"]).select(
        F.col("id").alias("a"), F.col("first_id").alias("b")
    )

    # One row for each band of each distinct set, of those bands that several sets share.
    firsts = filled.groupBy("set_1", "set_2").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("d"))
    members = firsts.select("d.id", F.col("d.n_shingles").alias("n"), F.explode("d.bands").alias("band"))
    members = store(
        members.join(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")
    )

    def lengths_fit(n: Column, m: Column) -> Column:
        return 100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)

    # An original is more like its edited copies than these are like each other, and so shares more bands.
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    middle = members.join(central, "id").groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("order"), "id", "n")).alias("m")
    )
    pairs = store(
        members.join(middle, "band")
        .where((F.col("id") != F.col("m.id")) & lengths_fit(F.col("n"), F.col("m.n")))
        .select(F.greatest("id", "m.id").alias("a"), F.least("id", "m.id").alias("b"))
        .distinct()
    )
    links = store(_confirmed(pairs, docs))
    found = connected_components(links)

    # What the first comparison left apart: documents in one band, but in different components.
    placed = members.where("size > 2").join(found, "id", "left").select(
        "band", "id", "n", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    ).where("lowest < highest")
    placed = store(placed.join(mixed.select("band"), "band"))
    links = links.unionByName(_links_between(_block_pairs(placed, docs))).unionByName(copies)

    return (
        signed.select("id", "n_shingles")
        .join(connected_components(links), "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows that repeat an id are copies too if their texts are equal; one of them stays.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti")
    repeated = store(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():  # as a rule; this saves dealing out all texts again
        return rest
    return rest.join(repeated, "doc_id", "left_anti").unionByName(
        rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    )
