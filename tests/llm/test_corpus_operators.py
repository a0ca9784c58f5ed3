"""The corpus operators against plain versions, on small rows with nulls, empty texts, ties and repeated rows."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lyricstar.llm import (
    bpe, common, components, decontamination, licence_scan, main_text, near_duplicates, page_layouts, personal_data, quality,
    repeated_passages, url_filter, vector_search,
)

TEXT = "doc_id long, text string, score string"


def words(seed, n):
    """Invented words, the same for a seed."""
    rng = random.Random(seed)
    return [rng.choice("bdgklmnprst") + rng.choice("aeiou") + str(rng.randrange(900)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(1, 120), words(2, 60)
    edited = [*base[:60], "edit", *base[61:]]
    rows = [
        (5, " ".join(base)), (3, " ".join(base).upper()), (9, " ".join(edited)), (1, " ".join(words(3, 90) + passage)),
        (2, " ".join(passage + words(4, 200))), (4, ""), (6, None), (7, "two words"), (8, "Two  words"),
        (None, " ".join(base)), (7, "two words"),
    ]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], TEXT)


def test_near_duplicates(spark, docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    groups = {i: r.component_id for i, r in found.items()}
    assert groups == {1: 1, 2: 2, 3: 3, 5: 3, 9: 3, 4: 4, 6: 6, 7: 7, 8: 7, None: None}
    assert found[5].n_shingles == 116 and found[7].n_shingles == 1 and found[6].n_shingles == 0
    kept = near_duplicates.keep_one_of_each_group(spark, docs, "").select("doc_id").collect()
    assert sorted((r.doc_id for r in kept), key=str) == [1, 2, 3, 4, 6, 7, None]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_many_copies_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)  # so that one group fills several blocks
    base, rng, rows = words(5, 120), random.Random(6), []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(1, 5)):
            copy[at] = f"edit{i}"
        rows.append((i, " ".join(copy), "x"))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for _, t, _ in rows]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXT)).collect()
    assert 1 < len(set(group)) < 60
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_blocks_of_texts_are_sent_one_by_one(spark, monkeypatch):
    setting, found = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    usual = spark.conf.get(setting)
    monkeypatch.setattr(near_duplicates, "store", lambda rows: found.append(spark.conf.get(setting)))
    block = "array<struct<id:long,component:long,text:string>>"
    near_duplicates._links_between(spark.createDataFrame([], f"x {block}, y {block}"))
    assert found == ["1"] and spark.conf.get(setting) == usual


def test_blocks_count_what_sets_share():
    rng = np.random.default_rng(7)
    x, y = ([np.unique(rng.integers(0, 9_000, n)) for n in sizes] for sizes in ((4_000, 1, 900), (6_000, 300)))
    rows = [np.repeat(np.arange(len(z)), [len(s) for s in z]) for z in (x, y)]
    found = near_duplicates._common(np.concatenate(x), rows[0], np.concatenate(y), rows[1], (3, 2))
    assert found.tolist() == [[len(np.intersect1d(a, b)) for b in y] for a in x]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_repeated_passages(docs):
    found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages.repeated_passages(docs).collect()}
    assert found == {(1, 90, 150), (2, 0, 60), (3, 0, 120), (5, 0, 120), (9, 0, 60), (9, 61, 120)}


def test_contamination(spark, docs):
    items = spark.createDataFrame(
        [(10, " ".join(words(2, 60)[20:40])), (2, "Two words"), (3, None), (None, "two words")], "item_id long, text string"
    )
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items, found[1].contaminated) == (150, 20, ["10"], True)
    assert (found[8].n_hit, found[8].items) == (2, ["2"]) and found[6].n_words == 0 and not found[5].contaminated
    changed = spark.createDataFrame([(1, " ".join(["x", *words(2, 60)[20:30], "other", *words(2, 60)[31:40]]), "")], TEXT)
    assert decontamination.contamination(changed, items).first().n_hit == 0
    assert decontamination.contamination(changed, items, missing=1).first().n_hit == 20


def test_passages_with_changed_words_are_reported_beside_exact_ones(spark, scratch):
    passage = words(2, 60)
    changed = [f"other{k}" if k % 12 == 11 else w for k, w in enumerate(passage)]
    rows = [(1, " ".join(changed), ""), (2, " ".join(passage), ""), (3, "two others", "")]
    spark.createDataFrame(rows, TEXT).write.parquet(scratch + "/documents.parquet")
    items = [(10, " ".join(passage)), (11, "two words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    found = {r.doc_id: r for r in decontamination.contaminated_documents(spark, scratch).collect()}
    assert [(found[i].n_hit, found[i].contaminated) for i in (1, 2, 3)] == [(0, False), (60, True), (0, False)]
    assert [(found[i].near_n_hit, found[i].near_items) for i in (1, 2, 3)] == [(60, ["10"]), (60, ["10"]), (0, [])]


def test_a_benchmark_searched_in_parts_gives_the_same(docs, monkeypatch):
    items = docs.sparkSession.createDataFrame(
        [(10, " ".join(words(2, 60)[20:40])), (2, "Two words"), (11, " ".join(words(2, 60)[30:50]))], "item_id long, text string"
    )

    def found():
        return sorted(map(str, decontamination.contamination(docs, items).drop("spans").collect()))

    whole = found()
    monkeypatch.setattr(decontamination, "PART_WORDS", 1)
    assert found() == whole and len(whole) == docs.count()


def test_highest_inner_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(400, 8)), 1))]
    vectors += [(400 + i, vectors[3][1]) for i in range(30)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.highest_inner_products(table, F.col("vec_id") % 100 == 0).collect()
    x = np.floor(np.array([v for _, v in vectors[:430]]) * 1024).astype(int)
    for q in range(0, 430, 100):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(430), -score)) if i != q][:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert own == [(k + 1, i, score[i]) for k, i in enumerate(best)]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example, 10.0.0.256 and 10.0.0.1; 4111 1111 1111 1111 or +1 (555) 555-0100!"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, None), (None, "", "y")], TEXT)
    found = {r.doc_id: r for r in personal_data.personal_data(rows).collect()}
    spans = "email:2:15,ip:32:40,card:42:61,phone:65:82"
    assert found[1].spans == spans and found[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[2].spans == "" and found[None].n_email == 0
    clean = personal_data.remove_personal_data(spark, rows, "").where("doc_id = 1").first()
    assert clean.text == "é <email>, 10.0.0.256 and <ip>; <card> or <phone>!" and clean.score == "x"


def test_a_name_that_always_stands_by_an_address_is_removed_too(spark):
    # Made-up names and addresses.
    rows = [(i, f"{' '.join(words(i, 6))} Zubrowka {' '.join(words(i + 500, 2))} z@mail.example {' '.join(words(i + 900, 9))}", "") for i in range(4)]
    rows += [(i, " ".join(words(i, 30)), "") for i in range(10, 200)] + [(300, "Zubrowka alone", "")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, TEXT)).collect()}
    assert "term:0:8" in found[300] and not found[50]


def test_names_are_found_by_the_texts_they_share_with_an_address(spark):
    # Made-up names and addresses: in a signature that is always the same, in headlines far from the address,
    # and in exact copies of one text, which tell no more than that text.
    rows = [(i, f"{' '.join(words(i, 40))} Zubrowka Quill z@mail.example", "") for i in range(5)]
    rows += [(i, f"Marlowe {' '.join(words(i, 90))} m@mail.example", "") for i in range(10, 15)]
    rows += [(i, "Pemberton p@mail.example", "") for i in range(20, 25)]
    rows += [(i, f"common {' '.join(words(i, 30))}", "") for i in range(30, 250)]
    rows += [(300, "Zubrowka, Marlowe, Pemberton", "")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, TEXT)).collect()}
    assert found[300] == "term:0:8,term:10:17" and found[20] == "email:10:24" and not found[50]


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, own = Tokenizer.from_file(path), bpe.TokenAutomaton(*bpe.read_vocabulary(path))
    rng = random.Random(3)
    texts = ["".join(rng.choice("aeinrst'lvé漢🙂 \n\t09.,-") for _ in range(rng.randrange(80))) for _ in range(1500)]
    for text in [*texts, "", "a<|endoftext|> b", "a" * 3000, "the  end \n x", "don't we'll"]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs).collect()}
    assert found[8].decoded == "Two  words" and found[6].ids == b""


def test_the_last_stage_returns_the_tokens_of_every_document(spark, docs):
    automaton = bpe.TokenAutomaton(*bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    found = bpe.tokenize_stage(spark, docs, "").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert automaton.decode(row.ids).decode() == texts[row.doc_id] and len(row.ids) == 4 * row.n_tokens


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet")
    rows = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    wrong = [r for r in rows if r.predicted != r.quality]
    assert len(wrong) < 0.03 * len(rows) and sum(r.quality for r in wrong) < 0.01 * len(rows)
    assert quality.fit([], []).score([b"", b"x"]).tolist() == [0.5, 0.5]


def test_rejected_texts_are_dropped_and_rows_stay_as_they_are(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(folder + "/documents.parquet").withColumn("id", F.lit("x")).withColumn("a.b", F.array("lang"))
    odd = table.limit(1).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    rows = table.unionByName(odd)
    model = quality.fit(*quality.labelled_sample(rows, spark.read.parquet(folder + "/labels.parquet")))
    wanted = {r.doc_id for r in quality.quality_scores(rows, model).where("predicted = 1").collect()}
    kept = quality.drop_low_quality(spark, rows, folder)
    assert kept.columns == rows.columns and 0 < len(wanted) < rows.count()
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in rows.collect() if r.doc_id in wanted)
    assert quality.drop_low_quality(spark, rows.limit(0), folder).isEmpty()


def test_licences(spark):
    text = "Intro.\nReleased under the MIT License.\nYour licence to drive was taken.\nAll rights reserved."
    found = licence_scan.licence_notices(spark.createDataFrame([(1, text, ""), (2, None, "")], TEXT)).collect()
    assert {r.paragraph_no: r.family for r in found} == {1: "MIT", 2: "unknown", 3: "all rights reserved"}


def test_notices_without_licence_words_and_wrapped_ones(spark):
    wrapped = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files, to deal in the Software\nwithout restriction")
    texts = {"CC BY-SA 4.0": "Creative Commons", "Creative Commons Attribution 4.0 International": "Creative Commons",
             "GPL-3.0-or-later": "GPL", "(c) 2020 Example Ltd": "all rights reserved", wrapped: "MIT"}
    rows = [(k, f"It rained.\n{t}\n\nThe sun came out, and all of the people left.", "") for k, t in enumerate(texts)]
    found = licence_scan.licence_notices(spark.createDataFrame(rows, TEXT)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(k, t, f) for k, (t, f) in enumerate(texts.items())]


@pytest.fixture(scope="module")
def field():
    return main_text.fit(page_layouts.labelled_pages())


def test_main_text_of_pages_that_were_not_learnt():
    pages = page_layouts.labelled_pages()
    field = main_text.fit(pages[:300])
    right = sum(set(field.main_blocks(page)) == main for page, main in pages[300:])
    assert right >= 90
    page = "<nav><a>Home</a></nav><article><h1>A &amp; b</h1><p>One\n two<br>three.<p>Four</article><footer>© x</footer>"
    assert field.main_blocks(page) == ["A & b", "One two three.", "Four"] and field.main_blocks("") == []


@pytest.mark.parametrize("other", [
    "<aside><p>Subscribe to our newsletter now.</p></aside>",
    '<section class="comments"><p>Great article, thank you for it!</p></section>',
    '<form action="/x"><p>Leave your address</p><button>Send</button></form>',
    '<div class="comments"><h3>Comments</h3><div class="comment"><p>I do not agree, since the river never rose so far.</p></div></div>',
])
def test_other_text_within_an_article_is_left_out(field, other):
    page = f"<nav><a>Home</a></nav><article><h1>The river</h1><p>It rained for days, and it rose.</p>{other}<p>Then the sun came out.</p></article>"
    assert field.main_blocks(page) == ["The river", "It rained for days, and it rose.", "Then the sun came out."]


def test_urls(spark):
    urls = ["http://A.example.net/en/1?x", "https://b.example.net/de/", "http://x.example.org/fr/2", "nothing", None,
            "http://casino-bonus.example.com/en/", "http://garden.example.com/en/#a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("b.example.net", "/de/", "net/", "block") and found[2][2:] == ("org/fr/", "allow")
    assert found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5][2:] == (None, "block") and found[6] == ("garden.example.com", "/en/", None, "allow")


def test_the_whole_url_is_judged(spark):
    # Made-up URLs; some texts are no URLs at all.
    names = ["garden", "museum", "weather", "kitchen", "library", "football"]
    urls = [f"http://{a}.example.com/{b}/{k}" for k, (a, b) in enumerate((a, b) for a in names for b in names)]
    wanted = {u: "allow" for u in [*urls, "kitchen garden"]}
    wanted |= {u: "block" for u in ("http://garden.example.com/casino-bonus", "http://museum.example.com/en/free-poker/7", "casino bonus")}
    rows = spark.createDataFrame(list(enumerate(wanted)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(rows, rules=()).collect()}
    assert found == dict(enumerate(wanted.values()))


def test_every_url_counts_in_the_models(spark):
    urls = spark.range(30_000).select(F.concat(F.lit("http://garden.example.com/"), "id").alias("url"))
    ends = url_filter.gram_counts(urls).where("not rejected and gram like '%$'")
    assert ends.agg(F.sum("n")).first()[0] == 30_000


def test_texts_are_copied_out_of_a_batch_by_groups():
    """Of 32 MB of texts, made up for the test, the first group takes no more than its own share."""
    texts = ["a" * (1 << 20)] * 32 + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(34)), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    groups = common.text_groups(iter([batch]))
    first = next(groups)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 2 * common.GROUP_BYTES
    found = [first, *groups]
    assert [i for rows, _ in found for i in rows.column(0).to_pylist()] == list(range(34))
    assert [t for _, group in found for t in group] == [(t or "").encode() for t in texts]
