"""SentencePiece encoding and decoding of whole corpora, giant documents included.

Encoding a text is a search for the best path over its pieces: a step's weight is the piece's
score in a unigram model; in a byte-pair model it is zero if the piece may
follow the one before (merging both together gives just these two) and minus infinity if not,
which leaves exactly the path that the merges take.

Documents longer than a chunk are cut anywhere.  A cut's states are the pieces that may lie
across it.  Each chunk yields the matrix of best weights from the states of its first cut to those of its
last; matrices combine by (max, +), in any grouping, and the best state at
every cut follows from the combined ones.  Then each chunk traces its own pieces.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from sentencepiece import SentencePieceProcessor

from jsonloom.llm.tables import add_columns, computed
from jsonloom.session import materialize

SPACE = "▁"
CHUNK = 32_768  # characters
NONE = float("-inf")


class Codec:
    """The pieces of a model, with the words met so far."""

    def __init__(self, model: bytes, unigram: bool = False):
        pieces = SentencePieceProcessor(model_proto=model)
        self.unigram, n = unigram, pieces.get_piece_size()
        plain = [i for i in range(n) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        self.id = {pieces.id_to_piece(i): i for i in plain}
        self.score = {p: pieces.get_score(i) for p, i in self.id.items()}
        self.least = min(self.score.values()) - 10.0
        self.bytes = {int(pieces.id_to_piece(i)[3:5], 16): i for i in range(n) if pieces.is_byte(i)}
        self.unknown = pieces.unk_id()
        self.text = [b""] * n
        for p, i in self.id.items():
            self.text[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.text[i] = bytes([b])
        self.longest = max(map(len, self.id))
        # Two characters that stand together in no piece always part.
        self.inside = {p[k:k + 2] for p in self.id for k in range(len(p) - 1)}
        apart = all(x == SPACE or y != SPACE for x, y in self.inside)
        line = "" if any("\n" in p for p in self.id) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + f"|{line}+" * bool(line)
                                if apart else r"(?s).+")
        # Pieces numbered from the one that merges first, and what two of them make.  Runs of
        # spaces can share a score, so words with such runs are merged one by one.
        order = sorted((p for p in self.id if p[:2] != SPACE * 2), key=lambda p: -self.score[p])
        self.place = {p: k for k, p in enumerate(order)}
        self.at_place = np.array([self.id[p] for p in order] + [-1])
        pairs = sorted((self.place[p[:k]] * len(order) + self.place[p[k:]], i) for p, i in self.place.items()
                       for k in range(1, len(p)) if p[:k] in self.place and p[k:] in self.place)
        self.pairs, self.made = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.seen: dict[str, bytes] = {}  # ids as 32-bit integers
        self.follows: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best piece, leftmost first, until none do."""
        part: list[str] = list(text)
        score = self.score
        if len(part) <= 64:  # short lists are searched faster than a heap is kept
            get = score.get
            pairs = [get(a + b, NONE) for a, b in zip(part, part[1:])]
            while pairs and (best := max(pairs)) > NONE:
                i = pairs.index(best)
                joined = part[i] + part.pop(i + 1)
                part[i] = joined
                del pairs[i]
                if i < len(pairs):
                    pairs[i] = get(joined + part[i + 1], NONE)
                if i:
                    pairs[i - 1] = get(part[i - 1] + joined, NONE)
            return part
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap = [(-score[p], i, p) for i in range(len(part) - 1) if (p := part[i] + part[i + 1]) in score]
        heapify(heap)
        while heap:
            _, i, joined = heappop(heap)
            j = after[i]
            if j >= len(part) or not part[i] or part[i] + part[j] != joined:
                continue
            part[i], part[j], after[i] = joined, "", after[j]
            if after[i] < len(part):
                before[after[i]] = i
                if (p := joined + part[after[i]]) in score:
                    heappush(heap, (-score[p], i, p))
            if (k := before[i]) >= 0 and (p := part[k] + joined) in score:
                heappush(heap, (-score[p], k, p))
        return [p for p in part if p]

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Ids of many words of known characters: one merge in every word at a time."""
        longest, n = max(map(len, words)), len(self.place)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), longest + 2), n, np.int32)  # n: nothing there
        ids[np.arange(longest + 2) < sizes[:, None]] = np.fromiter(
            map(self.place.__getitem__, "".join(words)), np.int32)
        done = np.full_like(ids, n)

        def join(a, b):
            key = a.astype(np.int64) * n + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            return np.where((self.pairs[at] == key) & (b < n), self.made[at], n).astype(np.int32)

        made = np.full_like(ids, n)
        made[:, :-1] = join(ids[:, :-1], ids[:, 1:])
        rows, columns = np.arange(len(words)), np.arange(longest + 2)
        while len(rows):
            at = made.argmin(axis=1)
            best = made[np.arange(len(rows)), at]
            going = best < n
            if not going.all():
                done[rows[~going]] = ids[~going]
                rows, ids, made, at, best = rows[going], ids[going], made[going], at[going], best[going]
            r, behind = np.arange(len(rows)), columns[:-1] > at[:, None]
            ids[r, at] = best
            for x in (ids, made):  # close the gap behind the merged pair
                np.copyto(x[:, :-1], x[:, 1:].copy(), where=behind)
            made[r, at] = join(best, ids[r, at + 1])
            left = np.flatnonzero(at)
            made[left, at[left] - 1] = join(ids[left, at[left] - 1], best[left])
        ends = (done < n).sum(axis=1).tolist()
        found, width = self.at_place[done].astype(np.int32).tobytes(), 4 * done.shape[1]
        return [found[at:at + 4 * e] for at, e in zip(range(0, len(found), width), ends)]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; none for null and empty ones."""
        words = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        seen = self.seen
        if len(seen) > 200_000:
            seen.clear()
        new = {w for ws in words for w in ws if w not in seen}
        if not self.unigram:
            strange = set("".join(new)) - self.place.keys()
            odd = re.compile(f"{SPACE}{SPACE}|[{re.escape(''.join(strange))}]" if strange else SPACE * 2).search
            plain = sorted((w for w in new if len(w) <= 40 and not odd(w)), key=len)
            for j in range(0, len(plain), 4096):
                seen.update(zip(plain[j:j + 4096], self.merge_all(plain[j:j + 4096])))
        seen.update([(w, np.array(self.word(w), np.int32).tobytes()) for w in new if w not in seen])
        return [np.frombuffer(b"".join(map(seen.__getitem__, ws)), np.int32) for ws in words]

    def weight(self, last: str | None, piece: str) -> float:
        """The weight of ``piece`` after ``last``; single characters are always pieces."""
        if self.unigram:
            return self.score.get(piece, self.least)
        key = (last or "", piece)
        if key not in self.follows:
            if len(self.follows) > 200_000:
                self.follows.clear()
            self.follows[key] = self.merge(key[0] + piece) == [p for p in key if p]
        return 0.0 if self.follows[key] else NONE

    def paths(self, text: str, start: int, last: str | None, stop: int) -> dict[int, tuple[float, int]]:
        """Best weight and last piece's start for every place that pieces from ``start`` reach.

        Pieces may begin before ``stop`` only, and end behind it.
        """
        best: dict[int, tuple[float, int]] = {start: (0.0, -1)}
        for at in range(start, stop):
            if at not in best:
                continue
            total, begun = best[at]
            before = last if begun < 0 else text[begun:at]
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:end]
                if (end == at + 1 or piece in self.score) and (w := total + self.weight(before, piece)) > NONE:
                    if end not in best or w > best[end][0]:
                        best[end] = (w, at)
                if text[end - 1:end + 1] not in self.inside:
                    break
        return best

    def ids(self, piece: str) -> list[int]:
        if piece in self.id:
            return [self.id[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]

    def word(self, word: str) -> list[int]:
        """Ids of a stretch that no piece crosses into."""
        if len(word) <= 64 and not self.unigram:
            parts = self.merge(word)
            try:
                return [self.id[p] for p in parts]
            except KeyError:
                return [i for p in parts for i in self.ids(p)]
        cuts = [0, *[i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.inside], len(word)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            part = word[a:b]
            if self.unigram:
                best, at, pieces = self.paths(part, 0, None, b - a), b - a, []
                while at:
                    pieces.append(part[best[at][1]:at])
                    at = best[at][1]
                pieces.reverse()
            else:
                pieces = self.merge(part)
            for p in pieces:
                out += self.ids(p)
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of normalised text that begins and ends where no piece crosses."""
        return [i for w in self.words.findall(text)
                for i in (np.frombuffer(self.seen[w], np.int32).tolist() if w in self.seen else self.word(w))]

    def decode(self, ids) -> str:
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text

    # Chunks of giant documents: ``text`` reaches ``longest`` characters past both cuts.

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that hold the character before ``cut``."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut)
                for b in range(cut, min(a + self.longest, len(text)) + 1)
                if b == a + 1 or text[a:b] in self.score]

    def free(self, text: str, first: int, last: int) -> tuple[int, int] | None:
        """The first and last place between two cuts that no piece crosses."""
        ends = []
        for places in (range(first + 1, last), range(last - 1, first, -1)):
            ends.append(next((i for i in places if text[i - 1:i + 1] not in self.inside), None))
        return None if ends[0] is None else (ends[0], ends[1])

    def matrix(self, text: str, first: int, last: int) -> np.ndarray:
        """Best weights from each state of the cut ``first`` to each of the cut ``last``."""
        starts = self.states(text, first) if first else [(0, 0)]
        ends = self.states(text, last)
        out = np.full((len(starts), len(ends)), NONE)
        free = self.free(text, first, last)

        def reach(start, stop):
            return self.paths(text, start[1], text[start[0]:start[1]] or None, stop)

        def exits(best):
            return [best[b][0] if b in best and best[b][1] == a else NONE for a, b in ends]

        if free:
            middle = sum(self.score_of(text[free[0]:free[1]])) if self.unigram else 0.0
            tail = np.array(exits(self.paths(text, free[1], None, last)))
            for i, s in enumerate(starts):
                if s[1] <= free[0]:
                    out[i] = reach(s, free[0]).get(free[0], (NONE,))[0] + middle + tail
        else:
            for i, s in enumerate(starts):
                out[i] = exits(reach(s, last)) if s[1] < last else [0.0 if e == s else NONE for e in ends]
        return out

    def score_of(self, text: str):
        """Piece weights of a stretch between free places, by the unigram scores."""
        for word in self.words.findall(text):
            best = self.paths(word, 0, None, len(word))
            yield best[len(word)][0]

    def trace(self, text: str, first: int, last: int, start: int, end: int) -> list[int]:
        """Ids of the pieces after state ``start`` up to and with state ``end``."""
        s = self.states(text, first)[start] if first else (0, 0)
        a, b = self.states(text, last)[end]
        if (a, b) == s:
            return []
        free = self.free(text, first, last)

        def back(best, at, stop):
            pieces = []
            while at > stop:
                pieces.append(text[best[at][1]:at])
                at = best[at][1]
            return [i for p in reversed(pieces) for i in self.ids(p)]

        before = text[s[0]:s[1]] or None
        if not free:
            return back(self.paths(text, s[1], before, last), b, s[1])
        return (back(self.paths(text, s[1], before, free[0]), free[0], s[1]) + self.encode(text[free[0]:free[1]])
                + back(self.paths(text, free[1], None, last), b, free[1]))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product of two chunks' matrices."""
    return (a[:, :, None] + b[None]).max(axis=1)


def best_states(matrices: list[np.ndarray], last: list[bool]) -> list[int]:
    """The state at every cut of the best path; ``last`` marks states at the text's very end."""
    def build(lo, hi):
        if hi - lo == 1:
            return matrices[lo], None, None
        mid = (lo + hi) // 2
        a, b = build(lo, mid), build(mid, hi)
        return combine(a[0], b[0]), a, b

    def walk(node, i, j):
        if node[1] is None:
            return [j]
        k = int((node[1][0][i] + node[2][0][:, j]).argmax())
        return walk(node[1], i, k) + walk(node[2], k, j)

    root = build(0, len(matrices))
    return walk(root, 0, int(np.where(last, root[0][0], NONE).argmax()))


def encode(docs: DataFrame, model: bytes, text_col: str = "text", unigram: bool = False,
           chunk: int = CHUNK, check: str | None = None) -> DataFrame:
    """Add ``ids``, the SentencePiece ids of the text, as the library gives them.

    ``model`` is the content of a model file that keeps texts as they are but for spaces (no
    Unicode normalisation) and puts one space in front.  Null and empty
    texts give no ids.  Texts longer than ``chunk`` characters are encoded by many tasks at once.  All
    columns and rows stay, repeated ones too; a column named ``ids`` is replaced, and so is one named ``check``:
    it tells whether the ids decode to the text.  The sign U+2581 stands for a space here and decodes to one.
    """
    docs = docs.drop("ids", *([check] if check else []))
    size = F.coalesce(F.length(text_col), F.lit(0))

    def whole():
        codec = _codec(model, unigram)

        def run(texts: list[str | None]) -> pa.Array:
            ids = codec.encode_all(texts)
            same = [codec.decode(i.tolist()) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts)] \
                if check else [None] * len(ids)
            return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["ids", "same"])
        return run

    held = next(n for n in map("encoded{}".format, range(len(docs.columns) + 1)) if n not in docs.columns)
    short = docs.where(size <= chunk).withColumn(held, computed(text_col, "struct<ids: array<int>, same: boolean>", whole))
    short = short.select(*docs.columns, F.col(held)["ids"].alias("ids"), *([F.col(held)["same"].alias(check)] if check else []))
    giant = docs.where(size > chunk).select(F.xxhash64(text_col).alias("h"), F.hash(text_col).alias("g"),
                                            F.col(text_col).alias("text")).dropDuplicates(["h", "g"])

    def cut(batches):
        reach = _codec(model, unigram).longest
        for b in batches:
            for h, g, t in zip(*(b[c].to_pylist() for c in ("h", "g", "text"))):
                t = SPACE + t.replace(" ", SPACE)
                for part, at in enumerate(range(0, len(t), chunk)):
                    lo, end = max(0, at - reach), min(at + chunk, len(t))
                    yield pa.RecordBatch.from_pylist([{
                        "h": h, "g": g, "part": part, "text": t[lo:end + reach], "first": at - lo,
                        "last": end - lo, "final": end == len(t)}], schema=_CHUNKS)

    def matrices(batches):
        codec = _codec(model, unigram)
        for b in batches:
            rows = b.to_pylist()
            found = [codec.matrix(r["text"], r["first"], r["last"]) for r in rows]
            yield pa.RecordBatch.from_pylist([
                {"h": r["h"], "g": r["g"], "part": r["part"], "rows": len(m), "weights": m.ravel().tolist(),
                 "ends": [not r["final"] or e == len(r["text"]) for _, e in codec.states(r["text"], r["last"])]}
                for r, m in zip(rows, found)], schema=_MATRICES)

    @F.pandas_udf("array<int>")
    def choose(parts: pd.Series) -> pd.Series:
        return pd.Series([np.array(best_states(
            [np.array(p["weights"]).reshape(p["rows"], -1) for p in ps], ps[-1]["ends"]), np.int32) for ps in parts])

    def trace(batches):
        codec = _codec(model, unigram)
        for b in batches:
            yield pa.RecordBatch.from_pylist([
                {"h": r["h"], "g": r["g"], "part": r["part"], "ids": codec.trace(
                    r["text"], r["first"], r["last"], r["states"][r["part"] - 1] if r["part"] else 0,
                    r["states"][r["part"]])} for r in b.to_pylist()], schema=_TRACED)

    chunks = materialize(giant.mapInArrow(cut, _ddl(_CHUNKS)))
    # One small matrix per chunk: a document's matrices are far smaller than its text.
    states = (chunks.repartition("h", "part").mapInArrow(matrices, _ddl(_MATRICES)).groupBy("h", "g")
              .agg(F.sort_array(F.collect_list(F.struct("part", "rows", "weights", "ends"))).alias("parts"))
              .select("h", "g", choose("parts").alias("states")))
    traced = (chunks.join(states, ["h", "g"]).repartition("h", "part").mapInArrow(trace, _ddl(_TRACED))
              .groupBy("h", "g").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select(F.col("h").alias("_h"), F.col("g").alias("_g"), F.flatten("parts.ids").alias("ids")))
    long = docs.where(size > chunk).join(traced, (F.xxhash64(text_col) == F.col("_h"))
                                         & (F.hash(text_col) == F.col("_g"))).drop("_h", "_g")
    if check:
        same = F.col(held) == F.translate(F.col(text_col), SPACE, " ")
        long = decode(long, model, held).withColumn(check, same).drop(held)
    return short.unionByName(long)


def decode(docs: DataFrame, model: bytes, out_col: str = "decoded") -> DataFrame:
    """Add the text of the column ``ids`` (null: null, no ids: empty)."""

    def texts():
        codec = _codec(model, False)
        return lambda rows: [[None if ids is None else codec.decode(ids) for ids in rows]]

    return add_columns(docs, "ids", [(out_col, StringType(), pa.string())], texts)


_CODECS: dict[tuple[bytes, bool], Codec] = {}


def _codec(model: bytes, unigram: bool) -> Codec:
    """The task's codec; Python workers are reused, and so are the words that they know."""
    if (model, unigram) not in _CODECS:
        _CODECS[model, unigram] = Codec(model, unigram)
    return _CODECS[model, unigram]


_KEY = [("h", pa.int64()), ("g", pa.int32()), ("part", pa.int32())]
_CHUNKS = pa.schema([*_KEY, ("text", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("final", pa.bool_())])
_MATRICES = pa.schema([*_KEY, ("rows", pa.int32()), ("weights", pa.list_(pa.float64())), ("ends", pa.list_(pa.bool_()))])
_TRACED = pa.schema([*_KEY, ("ids", pa.list_(pa.int32()))])


def _ddl(schema: pa.Schema) -> str:
    names = {"int64": "long", "int32": "int", "string": "string", "bool": "boolean", "double": "double"}
    kind = lambda t: f"array<{kind(t.value_type)}>" if pa.types.is_list(t) else names[str(t)]
    return ", ".join(f"{f.name} {kind(f.type)}" for f in schema)
