"""Find and remove personal data, and terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. They are the protected entities. The words of their texts are measured by how
much they reveal an entity: the pointwise mutual information between word and
entity over the corpus, relative to the entity's own information content. A
word that tells nearly as much as the entity itself is removed too, wherever
it stands. Everything is done with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store

#: Kinds in the order in which spans with the same start are listed. Quantifiers are possessive
#: and matches begin at the begin of a run, so that no text makes the search slow.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Different texts that must hold both a word and an entity.
SUPPORT = 3
#: The share of an entity's information that a word may not reveal.
DISCLOSURE = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right: every second digit from the right counts double."""
    def add(total: Column, c: Column) -> Column:
        d = c["d"].cast("int") * F.when(c["odd"], 1).otherwise(2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    reverse = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), (i % 2 == 0).alias("odd")))
    return F.aggregate(F.filter(reverse, lambda c: c["d"] != ""), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


SPAN = "struct<start: long, kind: int, end: long, value: string>"


def _spans(text: Column, pattern: str | Column, kind: int) -> Column:
    """All matches with their places: what lies between the matches gives the distances."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    placed = F.aggregate(
        F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("0"), found.alias("1")), F.lit(1), F.size(found)),
        F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda a: a["spans"],
    )
    return F.when(F.size(found) > 0, placed).otherwise(none)


def base_spans(text: Column) -> Column:
    """Personal data by its form: array of (start, kind, end, value) in code points, end exclusive."""
    def found(k: int, kind: str) -> Column:
        return F.filter(_spans(text, KINDS[kind], k), lambda s: _valid(kind, s["value"]))

    return F.array_sort(F.concat(*(found(k, kind) for k, kind in enumerate(KINDS))))


def _words(text: Column) -> Column:
    """Distinct lower-case words of three letters or more."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0)))


def disclosing_terms(found: DataFrame) -> DataFrame:
    """Words that reveal an entity: (term, disclosure), from (id, text, spans) of the whole corpus.

    Frequencies count different texts, wherever in them word and entity stand;
    exact copies count once.
    """
    found = found.withColumn("print", F.xxhash64("text"))
    near = store(
        found.where(F.size("spans") > 0).select(
            "print", F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"]))).alias("entities"),
            _words(F.regexp_replace("text", r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+", " ")).alias("terms"),  # without other entities
        ).dropDuplicates(["print"])
    )
    total = F.broadcast(found.agg(F.countDistinct("print").alias("n")))  # one row
    information = F.log(F.col("n") / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.col("n") / (F.col("n_entity") * F.col("n_term")))
    holders = near.select("print", F.explode("entities").alias("entity"))
    entities = holders.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= SUPPORT)
    holders = store(holders.join(entities, "entity").crossJoin(total).where(F.col("n") > F.col("n_entity")))
    # A word is in at least as many texts as it shares with entities. That rules out the words that are
    # too frequent to reveal an entity, even if they were in all of its texts, before pairs are formed.
    least = (
        near.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_least"))
        .where(F.col("n_least") >= SUPPORT)
        .crossJoin(F.broadcast(holders.agg(F.max("n").alias("of"), F.max("n_entity").alias("most"))))
        .where(F.log(F.col("of") / F.greatest("n_least", "most")) >= DISCLOSURE * F.log(F.col("of") / F.col("most")) - 1e-9)
        .select("term", "n_least")
    )
    terms = (
        near.join(holders.select("print").distinct(), "print", "left_semi")
        .select("print", F.explode("terms").alias("term")).join(least, "term")
    )
    pairs = store(
        holders.join(terms, "print")
        .where(F.log(F.col("n") / F.greatest("n_least", "n_entity")) >= DISCLOSURE * information - 1e-9)
        .groupBy("entity", "n_entity", "n", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= SUPPORT)
    )
    frequency = (
        found.select("print", F.explode(_words(F.col("text"))).alias("term"))
        .join(pairs.select("term").distinct(), "term", "left_semi").distinct()
        .groupBy("term").agg(F.count("*").alias("n_term"))
    )
    return (
        pairs.join(frequency, "term").groupBy("term").agg(F.max(mutual / information).alias("disclosure"))
        .where(F.col("disclosure") >= DISCLOSURE)
    )


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` (id, text) as (id, text, base, spans): by form only, and with disclosing terms (kind 4).

    A null text is empty and has no spans. Rows may repeat ids or have none.
    """
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    found = docs.select(column(id_col).alias("id"), text.alias("text")).withColumn("spans", base_spans(F.col("text")))
    terms = store(disclosing_terms(found))
    held = store(  # the terms that each document holds
        found.select("id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
        .groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("terms").isNotNull(), _spans(F.col("text"), pattern, len(KINDS)))
    return found.join(held, "id", "left").select(
        "id", "text", F.col("spans").alias("base"),
        F.array_sort(F.concat("spans", F.coalesce(more, F.array().cast(f"array<{SPAN}>")))).alias("spans"),
    )


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "term"]))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the spans by form, and all spans as text; one row per document."""
    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return with_spans(docs).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(read_table(spark, folder, "documents"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind, as in ``<email>``; of overlapping ones the first counts."""
    names = F.array(*map(F.lit, [f"<{k}>" for k in KINDS] + ["<term>"]))

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, a["at"].cast("int") + 1, F.greatest(s["start"] - a["at"], F.lit(0)).cast("int"))
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(a["parts"], F.array(between, names[s["kind"]])))
            .otherwise(a["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(text, a["at"].cast("int") + 1, F.length(text))
    ))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised in ``text``; ``n_chars`` follows."""
    rest = F.struct(*[column(c) for c in docs.columns if c != "text"])
    found = with_spans(docs.select(rest.alias("row"), "text"), "row")
    text = F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    found = found.select("id", text.alias("clean"))
    return found.select(*(
        F.col("clean").alias(c) if c == "text"
        else F.length("clean").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("id")[c].alias(c)
        for c in docs.columns
    ))
