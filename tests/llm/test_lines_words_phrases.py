"""Line dedup, spelling variants and collocations against plain versions, on small rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lyricstar.llm import collocations, line_dedup, spelling_variants

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def plain_lines(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_are_dropped_but_for_the_first_document(spark):
    rng = random.Random(1)
    lines = ["Subscribe to our news", " subscribe to OUR news\r", "short", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "ééééééééé", "", "\t"]
    lines += [f"an own line {k}" for k in range(300)]
    rows = [(i, "\n".join(rng.choices(lines, [9] * 8 + [1] * 300, k=rng.randrange(1, 40)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n"), (73, "an own line 1\n" * 20_000)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, key binary")
    found = line_dedup.drop_shared_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == plain_lines(rows)


def test_shared_lines_in_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "the same long line"), (1, "the same long line"), (1, "x\nthe same long line"), (None, "the same long line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.drop_shared_lines(docs).collect()] == [0, 0, 0, 0]
    more = docs.unionByName(spark.createDataFrame([(0, "The same long line ")], docs.schema))
    found = sorted((r.doc_id, r.text) for r in line_dedup.drop_shared_lines(more).collect() if r.doc_id is not None)
    assert found == [(0, "The same long line "), (1, ""), (1, ""), (1, "x")]
    assert line_dedup.drop_shared_lines(docs, documents=3).where("n_dropped > 0").isEmpty()
    assert line_dedup.drop_shared_lines(docs.limit(0)).isEmpty()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if words[x] >= 2 * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), words.get(form.get(w)))
    return out


@pytest.mark.parametrize("cell_words", [4, 256])  # so that a part fills several blocks, or shares one
def test_spelling_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling_variants, "BLOCK_CHARACTERS", 8 * cell_words)
    rng = random.Random(2)
    counts = Counter({w: rng.choice([2, 3, 3, 6, 12, 24, 48]) for w in (
        "".join(rng.choices("aabé", k=rng.randint(4, 8))) for _ in range(700)
    )})
    counts |= {"z" * 3000: 9, "z" * 2999: 3, "colour": 20, "color": 50, "colours": 7}
    words = spark.createDataFrame([*counts.items(), ("colour", 1), (None, 9)], "word string, n long")
    counts["colour"] += 1
    found = spelling_variants.spelling_variants(words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts)
    assert len(found) == len({r.word for r in found})
    assert spelling_variants.spelling_variants(words.limit(0)).isEmpty()


def test_document_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 7)
    texts = {1: "Été ÉTÉ a-b A_bĀété 日本x", 2: None, 3: "", 4: "longerthanapiece " * 3}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {(i, w, n) for i, t in texts.items()
            for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER))).items()}
    assert {tuple(r) for r in spelling_variants.document_words(docs).collect()} == want


def plain_collocations(rows, least, k):
    f, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                f.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    whole = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inner = {
        (p[0], *p[i:j]) for p, a in whole.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and a >= f[(p[0], *p[i:j])]
    }
    found = defaultdict(list)
    for p in whole.keys() - inner:
        lang, n = p[0], total[p[0]]
        cuts = [(f[p[:x]], f[(lang, *p[x:])]) for x in range(2, len(p))]
        score, _, left, right = min((1000 * whole[p] * n // (a * b), x, a, b) for x, (a, b) in enumerate(cuts))
        found[lang].append((-score, -whole[p], " ".join(p[1:]).encode(), left, right, n))
    return {
        (lang, rank): (x[2].decode(), -x[1], *x[3:], -x[0])
        for lang, xs in found.items() for rank, x in enumerate(sorted(xs)[:k], 1)
    }


@pytest.mark.parametrize("small", [True, False])  # so that containers burst and tries are spilled, or not
def test_collocations(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(collocations, "CONTAINER_PHRASES", 4)
        monkeypatch.setattr(collocations, "TRIE_PHRASES", 50)
    rng = random.Random(3)
    parts = ["New York", "new  york", "of the", "of\tthe", "a a a", "Été", "rock and roll", "and", ",", ".", "\n", "x y", ";;"]
    rows = [(lang, " ".join(rng.choices(parts, k=rng.randrange(60)))) for lang in ("en", "fr", None) for _ in range(25)]
    rows += [("und", "of the new york"), ("en", None), ("en", ""), ("de", "zu wenig"), ("en", "rock and roll " * 3000)]
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, n long")
    found = collocations.collocations(docs, least=8, k=30).collect()
    want = plain_collocations(rows, 8, 30)
    assert {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == want
    assert len(want) > 60 and collocations.collocations(docs.limit(0)).isEmpty()


def test_repeated_phrases_do_not_fill_the_trie(monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 3)
    trie = collocations.PhraseTrie()
    for _ in range(5):
        trie.add([(1,), (1, 2)], [1, 1])
    assert not trie.full
    trie.add([(2,)], [4])
    assert trie.full and list(trie.spill()) == [([(1,), (1, 2), (2,)], [5, 5, 4])] and not trie.full
