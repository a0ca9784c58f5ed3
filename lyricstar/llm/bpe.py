"""Byte-pair encoding with a tokenization automaton.

The states of the automaton are the tokens: after reading a token, only those
tokens may follow that the merge rules would leave standing beside it. The
automaton that accepts every sequence of bytes is turned into this one by a
gadget for each merge (left, right) in order of rank: the transition from
``left`` on ``right`` is removed, and the new token gets a state with the
transitions of ``right``, and is allowed wherever ``left`` was. So exactly one
path through the automaton spells a word, and its labels are the encoding.

With 50,000 merges the finished table would hold billions of entries. A
gadget changes few of them, so a transition is compiled when it is first
needed, by going back through the gadgets that made it, and then kept.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, text_groups

#: How byte-level tokenizers cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space other than the space itself, as the pattern's \\s has it.
OTHER_SPACES = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Encoded words and transitions that a task keeps; beyond it, it starts anew.
KEPT_WORDS = 500_000
KEPT_TRANSITIONS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class TokenAutomaton:
    """Encode words and decode tokens by the merges of a byte-level vocabulary."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[bytes, int]):
        self.labels = {i: t for t, i in (vocabulary | special).items()}
        self.special = special
        #: For each token the rank of its merge and its two parts; bytes have rank -1.
        self.made = {i: (-1, i, i) for t, i in vocabulary.items() if len(t) == 1}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            if self.rank.setdefault(pair, rank) == rank:
                self.made.setdefault(vocabulary[left + right], (rank, *pair))
        self.transitions: dict[tuple[int, int], bool] = {}
        #: Tokens that the merges build from their own bytes, by those bytes.
        stands: dict[int, bool] = {}
        for token, (rank, left, right) in sorted(self.made.items(), key=lambda made: made[1][0]):
            stands[token] = rank < 0 or (stands[left] and stands[right] and self._compile(left, right, rank))
        self.tokens = {self.labels[i]: i for i, ok in stands.items() if ok}
        #: The length of the longest token by its first three bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.tokens:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 2))
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        marks = "|".join(regex.escape(s.decode()) for s in sorted(special, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.split = regex.compile(WORDS).findall

    def _compile(self, left: int, right: int, before: int) -> bool:
        """Whether the gadgets of rank under ``before`` leave the transition from ``left`` on ``right``."""
        while self.rank.get((left, right), before) >= before:
            (made_left, _, end), (made_right, begin, _) = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            # The younger token took its transitions over from one of its parts. Merges go
            # from left to right, so one of the same rank has already acted on the left.
            if made_left > made_right:
                before, left = made_left, end
            else:
                before, right = made_right + 1, begin
        return False

    def may_follow(self, left: int, right: int) -> bool:
        """The automaton's transition from ``left`` on ``right``."""
        known = self.transitions.get((left, right))
        if known is None:
            if len(self.transitions) >= KEPT_TRANSITIONS:
                self.transitions.clear()
            known = self.transitions[left, right] = self._compile(left, right, len(self.rank) + len(self.made))
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``, trying long tokens first."""
        if word in self.tokens:
            return [self.tokens[word]]
        tokens, longest, follow = self.tokens, self.longest, self.transitions
        path: list[int] = []
        at, last = 0, -1
        dead: set[tuple[int, int]] = set()  # positions and last tokens from where the word can't be finished
        while at < len(word):
            for end in range(min(len(word), at + longest.get(word[at : at + 3], 2)), at, -1):
                token = tokens.get(word[at:end])
                if token is None or (dead and (end, token) in dead):
                    continue
                if last < 0 or follow.get((last, token)) or self.may_follow(last, token):
                    path.append(token)
                    at, last = end, token
                    break
            else:
                dead.add((at, last))
                at -= len(self.labels[path.pop()])
                last = path[-1] if path else -1
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers; marks such as end of text are one token."""
        if self.marks is None or not self.marks.search(text):
            return self._encode_plain(text)
        parts = self.marks.split(text)
        return b"".join(
            self.special[p.encode()].to_bytes(4, "little") if k % 2 else self._encode_plain(p)
            for k, p in enumerate(parts)
        )

    def _encode_plain(self, text: str) -> bytes:
        """Encode piece by piece, cut before each space; a piece that was seen before is only looked up.

        A word of the pattern never crosses such a cut, unless other white space touches the space.
        """
        if "  " in text or any(s in text and (s + " " in text or " " + s in text) for s in OTHER_SPACES):
            return self._encode_piece(text)
        known = self.pieces
        if len(known) >= KEPT_WORDS:
            known.clear()
        first, *pieces = text.split(" ")
        for piece in set(pieces).difference(known):
            known[piece] = self._encode_piece(" " + piece)
        return self._encode_piece(first) + b"".join([known[piece] for piece in pieces])

    def _encode_piece(self, text: str) -> bytes:
        out, known = [], self.words
        if len(known) >= KEPT_WORDS:
            known.clear()
        for word in self.split(text):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", self.encode_word(word.encode())).tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The labels of a path, one after another."""
        labels = self.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()])


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[bytes, int]]:
    """Vocabulary, merges and special tokens of a byte-level tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters = byte_letters()

    def spell(token: str) -> bytes:
        return bytes(letters[c] for c in token)

    pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    return (
        {spell(t): i for t, i in file["model"]["vocab"].items() if t not in special},
        [(spell(a), spell(b)) for a, b in pairs],
        {t.encode(): i for t, i in special.items()},
    )


#: The automaton that this process built last, by its key: later tasks use it again.
_built: dict[str, TokenAutomaton] = {}


def _automaton(key: str, shared: Broadcast) -> TokenAutomaton:
    if key not in _built:
        _built.clear()
        _built[key] = TokenAutomaton(*shared.value)
    return _built[key]


def encode_and_decode(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and decode the tokens again: (``id_col``, ``ids``, ``decoded``).

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text
    that the ids spell. ``tokenizer`` is the path of a byte-level tokenizer's
    JSON file on the driver, by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names. A null text is empty
    and gives no ids.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared, key = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path)), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, shared)
        for batch, texts in text_groups(batches):
            ids = [automaton.encode(t.decode()) for t in texts]
            decoded = [automaton.decode(i).decode("utf-8", "replace") for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"]
            )

    tokens = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text")
    ).mapInArrow(run, "id long, ids binary, decoded string")
    return tokens.withColumnRenamed("id", id_col)


def document_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document, as ``encode_and_decode`` gives them, their number, and checksums of the ids and of the decoded text."""
    return encode_and_decode(docs, tokenizer).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of the whole ``documents`` table."""
    return document_tokens(read_table(spark, folder, "documents")).drop("ids")


def tokenize_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of ``docs``, with their number and checksums."""
    return document_tokens(docs)
