"""Judge URLs by lists of hosts and paths, and beyond them by a language model of characters.

Two Markov models of variable order, one of accepted and one of rejected URLs,
give the log-likelihood of a whole URL. Their difference per character, on a
scale fitted to the known URLs, decides where no rule does.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table

#: (verdict, host, path): a rule holds for the host and its subdomains, for paths that begin so.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Words in URLs of spam, adult, gambling, piracy and tracking sites, from which rejected examples are made.
REJECTED_WORDS = """
    adult ads adserver babes bet bets betting bingo bonus bullion camgirls cams cash casino cheap clickbait coupon
    crack cracked cum dating deals doorway dope drugs escort erotic fake farm free gambling giveaway hack hardcore
    hentai hookup jackpot keygen lottery loan loans malware meds miracle money nude payday pharma phishing pills poker
    popup porn prize promo replica rolex scam sex sexy slots spam spyware steroids stream torrent track tracker
    tracking traffic viagra virus warez webcam weightloss win winner x xxx
""".split()
ORDER = 5
#: Characters that a model expects besides those it has seen.
SPARE_CHARACTERS = 64


WORD = re.compile(r"[^\W_]+")


def grams(text: str) -> Iterator[str]:
    """Each character of ``text`` behind its context of up to ORDER characters; ^ begins a text and $ ends it."""
    text = "^" + text + "$"
    return (text[max(0, k - ORDER) : k + 1] for k in range(1, len(text)))


class CharacterModel:
    """A Markov model that trusts each longer context as far as it has been seen (Witten-Bell smoothing)."""

    def __init__(self, seen: dict[str, int]):
        self.counts: Counter = Counter()
        for gram, n in seen.items():
            for k in range(len(gram)):
                self.counts[gram[k:]] += n
        #: How often each context was seen, and how many different characters followed.
        self.totals: Counter = Counter()
        self.kinds: Counter = Counter()
        for gram, n in self.counts.items():
            self.totals[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1
        self.known: dict[str, float] = {}

    def log_likelihood(self, text: str) -> float:
        return sum(map(self._step, grams(text)))

    def _step(self, gram: str) -> float:
        value = self.known.get(gram)
        if value is None:
            p = 1 / (self.kinds.get("", 0) + SPARE_CHARACTERS)
            for n in range(len(gram)):
                context = gram[len(gram) - 1 - n : -1]
                kinds = self.kinds.get(context)
                if kinds is None:
                    break
                p = (self.counts.get(gram[len(gram) - 1 - n :], 0) + kinds * p) / (self.totals[context] + kinds)
            value = math.log(p)
            if len(self.known) < 1_000_000:
                self.known[gram] = value
        return value


@dataclass(frozen=True)
class UrlModel:
    accepted: CharacterModel
    rejected: CharacterModel

    def ratio(self, url: str) -> float:
        """How much likelier ``url`` is among rejected URLs, per character."""
        return (self.rejected.log_likelihood(url) - self.accepted.log_likelihood(url)) / (len(url) + 1)


def examples(url: str) -> Iterator[tuple[bool, str]]:
    """What a lower-case URL teaches: (rejected, text).

    A URL with a rejected word in its host or path is a rejected example;
    parameters such as ``ref=x`` don't make it one. Any other URL is an accepted
    example, and a rejected one once rejected words stand in the place of one of
    its own. So the models differ in these words and not in what all URLs share.
    """
    begin = url.find("://") + 3 if "://" in url else 0
    if not set(REJECTED_WORDS).isdisjoint(WORD.findall(re.split("[?#]", url[begin:], maxsplit=1)[0])):
        yield True, url
        return
    yield False, url
    places = [m.span() for m in WORD.finditer(url, begin)]
    if places:
        pick, place = divmod(zlib.crc32(url.encode()), len(places))
        pick, first = divmod(pick, len(REJECTED_WORDS))
        pick, second = divmod(pick, len(REJECTED_WORDS))
        words = REJECTED_WORDS[first] + ("-" + REJECTED_WORDS[second] if pick % 2 else "")
        yield True, url[: places[place][0]] + words + url[places[place][1] :]


def gram_counts(urls: DataFrame) -> DataFrame:
    """How often each character follows its context in the examples of distinct ``urls``: (rejected, gram, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((bad, g) for url in batch.column(0).to_pylist() for bad, text in examples(url) for g in grams(text))
            bad, gram = zip(*seen, strict=True) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bad, pa.bool_()), pa.array(gram, pa.string()), pa.array(seen.values(), pa.int64())], ["rejected", "gram", "n"]
            )

    return urls.mapInArrow(count, "rejected boolean, gram string, n long").groupBy("rejected", "gram").agg(F.sum("n").alias("n"))


def fit(counted: Iterable[tuple[bool, str, int]]) -> UrlModel:
    """The models from counts of the URLs; every rejected word counts as an example of its own, too."""
    seen: tuple[Counter, Counter] = Counter(), Counter(g for w in REJECTED_WORDS for g in grams(w))
    for rejected, gram, n in counted:
        seen[rejected][gram] += n
    return UrlModel(CharacterModel(seen[0]), CharacterModel(seen[1]))


#: The model that this process used last, by its key: later tasks use it again.
_built: dict[str, UrlModel] = {}


def _model(key: str, shared: Broadcast) -> UrlModel:
    if key not in _built:
        _built.clear()
        _built[key] = fit(zip(*(c.to_pylist() for c in shared.value.columns), strict=True))
    return _built[key]


def calibrate(urls: DataFrame, key: str, shared: Broadcast) -> tuple[float, float]:
    """Scale and offset that turn a ratio into log-odds, from the examples of distinct ``urls``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(bad, _model(key, shared).ratio(text)) for url in batch.column(0).to_pylist() for bad, text in examples(url)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.float64())], ["rejected", "ratio"]
            )

    found = urls.mapInArrow(measure, "rejected boolean, ratio double").groupBy("rejected").agg(
        F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("width")
    )
    by_kind = {r.rejected: (r["mean"], r.width + 1e-3) for r in found.collect()}
    (low, narrow), (high, wide) = by_kind.get(False, (-0.1, 0.1)), by_kind.get(True, (0.1, 0.1))
    # The border lies as many widths above the accepted URLs as below the rejected ones.
    border = (low * wide + high * narrow) / (narrow + wide)
    scale = max(high - low, 1e-3) / (narrow * wide)
    return scale, -scale * border


def with_host_and_path(urls: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """(id, host, path, url): host and path are empty for a null URL or one without ``://``, ``url`` is in lower case."""
    url = F.coalesce(column(url_col).cast("string"), F.lit(""))
    rest = F.regexp_extract("url", r"^(?s:.*?)://((?s:.*))", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        urls.select(column(id_col).alias("id"), url.alias("url"))
        .select("id", rest.alias("rest"), F.lower("url").alias("url"))
        .select(
            "id",
            F.translate(F.regexp_extract("rest", r"^[^/?#]*+", 0), upper, lower).alias("host"),
            F.regexp_extract("rest", r"^[^/?#]*+([^?#]*+)", 1).alias("path"),
            "url",
        )
    )


def judge_urls(urls: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """A verdict for every URL: (``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``score``).

    Of the rules that fit, the longest decides (host and path together).
    ``score`` is the model's probability that the whole URL is to be rejected;
    without a rule, it is blocked from 0.5 on. URLs without a host fit no rule and
    are judged by the model like any text. A null or empty one scores 0.
    """
    parts = with_host_and_path(urls, id_col, url_col)
    known = parts.select("url").where("url != ''").distinct()
    shared, key = urls.sparkSession.sparkContext.broadcast(gram_counts(known).toArrow()), uuid.uuid4().hex
    scale, offset = calibrate(known, key, shared)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [scale * _model(key, shared).ratio(url) + offset if url else -math.inf for url in batch.column(3).to_pylist()]
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) if x > -math.inf else 0.0 for x in odds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.float64())], ["id", "host", "path", "score"])

    scored = parts.select(F.col("id").cast("long").alias("id"), "host", "path", "url").mapInArrow(
        score, "id long, host string, path string, score double"
    )
    rule = verdict = None
    for kind, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path) if rule is None else rule.when(fits, host + path)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", (F.lit(None) if rule is None else rule).cast("string").alias("rule"),
        (judged if verdict is None else F.coalesce(verdict, judged)).alias("verdict"), "score",
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
