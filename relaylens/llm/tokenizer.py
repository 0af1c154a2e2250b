"""Byte-level BPE as a deterministic automaton: encode by table lookups, decode by arc labels.

The automaton reads tokens.  It starts with one state and an arc back to it for every byte;
then each merge, in order, adds a gadget: the state behind the left token is copied
without the arc of the right token, and an arc of the merged token leads where the
right one led.  What is left accepts exactly one way to write each word, the one
that applying the merges in order gives.  A copy differs from its original
by one missing arc, so a state is stored as what it lacks: intervals in an
order of the tokens that keeps those that begin alike together.

Words are encoded many at a time: from each position, a trie over the tokens' bytes finds
those that may follow, and the automaton tells which of them does.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import slices

# The byte-level split pattern of this family of vocabularies: contractions, then runs of letters,
# numbers or other signs with one space before them, then white space.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG = 48  # longer words are encoded one by one
_KNOWN = 800_000  # words whose ids a worker remembers


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {chr(b): b for b in plain}
    return names | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@dataclass
class Automaton:
    """The compiled tables; all arrays, to be sent to tasks."""

    labels: np.ndarray  # bytes of all tokens, one after the other
    label_at: np.ndarray
    target: np.ndarray  # state behind each token
    place: np.ndarray  # a token's place in the order of the tokens
    edges: np.ndarray  # of each state, where intervals of missing arcs begin and end
    step: np.ndarray  # trie: arcs as parent node << 8 | byte, sorted
    step_to: np.ndarray
    node_token: np.ndarray
    special: dict[str, int]

    @classmethod
    def compile(cls, vocabulary: dict) -> Automaton:
        """Compile the content of a tokenizer file (byte-level BPE without normaliser)."""
        model, before = vocabulary["model"], vocabulary["pre_tokenizer"]
        added = vocabulary.get("added_tokens") or []
        plain = before["type"] == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"] and not vocabulary["normalizer"]
        if not plain or any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added) or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE files without normaliser, prefix space or trimming special tokens are supported")
        names, special = byte_names(), {x["content"]: x["id"] for x in added}
        words = {token: bytes(names[c] for c in token) for token in model["vocab"] if token not in special}
        ids = model["vocab"]
        size = max([*ids.values(), *special.values()]) + 1

        left, born = np.full(size, -1), np.full(size, -1)
        alive, state_of = np.zeros(size, bool), np.zeros(size, np.int64)
        for name in names:
            if name in ids:
                alive[ids[name]] = True
        lacks: list[tuple[int, int, int]] = [(-1, -1, -1)]  # of each state: the one copied, the token and the merge that took it
        for k, merge in enumerate(model["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            w, u, v = ids[u + v], ids[u], ids[v]
            if alive[w]:
                raise ValueError(f"two merges give the same token: {merge}")
            if not (alive[u] and alive[v]):
                continue
            spine, x, after = {}, v, 1 << 60
            while x >= 0:
                spine[x], after, x = after, born[x], left[x]
            s = state_of[u]
            while s and not (lacks[s][1] in spine and spine[lacks[s][1]] >= lacks[s][2]):
                s = lacks[s][0]
            if s:
                continue  # the two never meet
            behind = state_of[v]
            lacks.append((state_of[u], v, k))
            state_of[u], state_of[w] = len(lacks) - 1, behind
            left[w], born[w], alive[w] = u, k, True

        # Tokens in an order where each is followed by those that begin with it, the latest merge first.
        children: dict[int, list[int]] = {}
        for t in np.flatnonzero(alive)[np.argsort(-born[alive], kind="stable")].tolist():
            children.setdefault(int(left[t]), []).append(t)
        place, over, todo, n = np.full(size, -1), np.zeros(size, np.int64), children[-1][::-1], 0
        while todo:
            t = todo.pop()
            if t < 0:
                over[~t] = n
                continue
            place[t] = n
            n += 1
            todo += [~t, *children.get(t, [])[::-1]]

        def missing(token: int, k: int) -> tuple[int, int]:
            older = next((c for c in children.get(token, []) if born[c] < k), None)
            return int(place[token]), int(over[token] if older is None else place[older])

        gaps = [(0, 0), *(missing(t, k) for _, t, k in lacks[1:])]
        states, numbered = np.unique(state_of[alive], return_inverse=True)
        target = np.zeros(size, np.int64)
        target[alive] = numbered + 1  # 0: the start, which lacks nothing
        edges = [np.zeros(0, np.int64)]
        for i, s in enumerate(states.tolist()):
            own = []
            while s:
                own.append(gaps[s])
                s = lacks[s][0]
            if own:
                spans = np.array(sorted(own))
                reach = np.maximum.accumulate(spans[:, 1])
                new = np.append(True, spans[1:, 0] > reach[:-1])
                ends = reach[np.append(new[1:], True)]
                edges.append((i + 1 << 20) + np.stack([spans[new, 0], ends], axis=1).ravel())

        label = [b""] * size
        for token, raw in words.items():
            label[ids[token]] = raw
        nodes, node_token = {}, [-1]
        for t in np.flatnonzero(alive).tolist():
            node = 0
            for byte in label[t]:
                node = nodes.setdefault(node << 8 | byte, len(node_token))
                if node == len(node_token):
                    node_token.append(-1)
            node_token[node] = t
        for text, t in special.items():
            label[t] = text.encode()
        step = np.fromiter(nodes, np.int64, len(nodes))
        order = np.argsort(step)
        return cls(
            np.frombuffer(b"".join(label), np.uint8),
            np.cumsum([0, *map(len, label)]),
            target,
            place,
            np.concatenate(edges),
            step[order],
            np.fromiter(nodes.values(), np.int32, len(nodes))[order],
            np.array(node_token, np.int32),
            special,
        )


class Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class Codec:
    """Encodes and decodes whole columns with a compiled automaton."""

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = a = automaton
        self.next = np.zeros((len(a.node_token), 256), np.int32)
        self.next[a.step >> 8, a.step & 255] = a.step_to
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(a.special, key=len, reverse=True))) + ")") if a.special else None
        self._forget()

    def _forget(self) -> None:
        special = self.automaton.special
        self.numbers = Numbers()
        self.ids, self.at = np.array([*special.values()], np.int32), np.arange(len(special) + 1)
        for word in special:
            self.numbers[word] = len(self.numbers)

    def _follows(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        a = self.automaton
        return np.searchsorted(a.edges, (state << 20) + a.place[token], "right") & 1 == 0

    def _paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of one length, right-aligned in rows, and how many each has."""
        a, (n, length) = self.automaton, words.shape
        state = np.zeros((length + 1, n), np.int64)
        token, back = np.full((length + 1, n), -1, np.int32), np.zeros((length + 1, n), np.int32)
        for start in range(length):
            # Every beginning of a word has its one path, too.
            rows, node = np.arange(n), np.zeros(n, np.int32)
            for end in range(start, length):
                node = self.next[node, words[rows, end]]
                rows, node = rows[node > 0], node[node > 0]
                if not len(rows):
                    break
                found = a.node_token[node]
                some = np.flatnonzero(found >= 0)
                some = some[self._follows(state[start, rows[some]], found[some])]
                at, found = rows[some], found[some]
                state[end + 1, at], token[end + 1, at], back[end + 1, at] = a.target[found], found, start
        ids, count = np.full((n, length), -1, np.int32), np.zeros(n, np.int64)
        rows, at = np.arange(n), np.full(n, length)
        while len(rows):
            count[rows] += 1
            ids[rows, length - count[rows]] = token[at, rows]
            at = back[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        return ids, count

    def _long_path(self, word: bytes) -> list[int]:
        a = self.automaton
        state, token, back = [0] * (len(word) + 1), [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for start in range(len(word)):
            node = 0
            for end in range(start, len(word)):
                node = int(self.next[node, word[end]])
                if not node:
                    break
                found = int(a.node_token[node])
                if found >= 0 and not np.searchsorted(a.edges, (state[start] << 20) + int(a.place[found]), "right") & 1:
                    state[end + 1], token[end + 1], back[end + 1] = int(a.target[found]), found, start
        ids, at = [], len(word)
        while at:
            ids.append(token[at])
            at = back[at]
        return ids[::-1]

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        start = np.cumsum(length) - length
        count, parts = np.zeros(len(raw), np.int64), {}
        for n in np.unique(length).tolist():
            rows = np.flatnonzero(length == n)
            if n <= _LONG:
                ids, count[rows] = self._paths(data[start[rows, None] + np.arange(n)])
                parts[n] = rows, ids[ids >= 0]
            else:
                paths = [self._long_path(raw[i]) for i in rows]
                count[rows] = [len(x) for x in paths]
                parts[n] = rows, np.array([t for x in paths for t in x], np.int32)
        at = np.concatenate([[0], np.cumsum(count)])
        ids = np.zeros(at[-1], np.int32)
        for rows, own in parts.values():
            ids[spread(at[rows], count[rows])] = own
        self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, self.at[-1] + at[1:]])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the n + 1 places where each text's begin."""
        if len(self.numbers) > _KNOWN:
            self._forget()
        words, ends = [], [0]
        for text in texts:
            if self.special and text and self.special.search(text):
                for i, part in enumerate(self.special.split(text)):
                    words += [part] if i % 2 else self.split.findall(part)
            elif text:
                words += self.split.findall(text)
            ends.append(len(words))
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        count = self.at[number + 1] - self.at[number]
        ids = self.ids[spread(self.at[number], count)]
        total = np.concatenate([[0], np.cumsum(count)])[ends]
        return ids, total

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts whose ids lie between the places ``at``, as the labels of the arcs they took."""
        a = self.automaton
        begin, count = a.label_at[ids], a.label_at[ids + 1] - a.label_at[ids]
        data = a.labels[spread(begin, count)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(count)])[at].tolist()
        return [data[x:y].decode("utf-8", "replace") for x, y in zip(cuts[:-1], cuts[1:], strict=True)]


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``start`` and are ``count`` long."""
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def load(path: str) -> Automaton:
    """Compile a tokenizer file that the driver can read."""
    with open(path, encoding="utf-8") as file:
        return Automaton.compile(json.load(file))


def compiled(frame: DataFrame, path: str):
    """Compile once on the driver; tasks get the tables, whose size the vocabulary bounds."""
    return frame.sparkSession.sparkContext.broadcast(vars(load(path)))


def codec_of(automaton) -> Codec:
    """The codec of this worker process; it keeps the words it knows from task to task."""
    held = automaton.value
    if "codec" not in held:
        held["codec"] = Codec(Automaton(**held))
    return held["codec"]


def _lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))


def encode(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids array<int>`` of every text; a null text has no ids. Other columns are not read."""
    automaton = compiled(documents, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(automaton)
        for batch in slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(*codec.encode(batch.column("text").to_pylist()))], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ids; null ids give an empty text."""
    automaton = compiled(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(automaton)
        for batch in batches:
            ids = batch.column("ids")
            at = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            texts = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), at)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both.

    ``n_tokens``; ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` of the decoded text.  A null text counts as empty; each row
    of a repeated ``doc_id`` is its own; other columns are not read.
    """
    automaton = compiled(documents, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(automaton)
        for batch in slices(batches, "text", 2 << 20):
            ids, at = codec.encode(batch.column("text").to_pylist())
            raw = memoryview(ids.astype("<u4").tobytes())
            cuts = (at * 4).tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": np.diff(at),
                    "ids_sha256": [sha256(raw[x:y]).hexdigest() for x, y in zip(cuts[:-1], cuts[1:], strict=True)],
                    "decoded_sha256": [sha256(x.encode()).hexdigest() for x in codec.decode(ids, at)],
                }
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
