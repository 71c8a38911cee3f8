"""Packing tokenised documents into as few training sequences of a fixed size as can be found.

Only longer documents are cut.  What decides a packing is how many pieces there are of each length, and there
are at most ``size`` lengths, so the fillings are planned from those counts, however many documents there are.
A filling with a number of repeats then stands for a range of pieces of each of its lengths, and every piece finds
its place from its position among all pieces ordered by length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.tables import text_bytes
from jsonloom.operators.ids import prefix_sum
from jsonloom.session import materialize

SIZE = 4096
END = 1  # id that closes every document
Filling = tuple[tuple[int, int], ...]  # lengths and how many pieces of each, longest first


# ------------------------------------------------------------------ planning ---

def best_fit(counts: dict[int, int], size: int) -> list[tuple[Filling, int]]:
    """Best-fit-decreasing packing of ``counts`` pieces per length: fillings and their repeats.

    Bins with equal contents are one group, so a length takes a few steps whatever its count.
    """
    room: list[int] = []  # distinct free space of open groups, ascending
    groups: dict[int, list[tuple[Filling, int]]] = defaultdict(list)

    def add(free: int, filling: Filling, times: int) -> None:
        if times:
            if not groups[free]:
                insort(room, free)
            groups[free].append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(room, length)
            if at == len(room):  # nothing open fits: fill new bins
                free, filling, times = size, (), -(-left // (size // length))
            else:
                free = room[at]
                filling, times = groups[free].pop()
                if not groups[free]:
                    room.pop(at)
            each = free // length
            full = min(times, left // each)
            add(free - each * length, (*filling, (length, each)), full)
            left -= full * each
            if full < times:
                rest = min(left, each)
                if rest:
                    add(free - rest * length, (*filling, (length, rest)), 1)
                    left -= rest
                if filling:
                    add(free, filling, times - full - (rest > 0))
    return [g for same in groups.values() for g in same]


def fewest(counts: dict[int, int], size: int) -> int:
    """A number of bins that no packing can go below (Martello and Toth's second bound)."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    n = np.array([counts[x] for x in lengths], dtype=np.int64)
    best = 0
    for small in [0, *lengths[lengths <= size // 2].tolist()]:
        alone = n[lengths > size - small].sum()
        half = (lengths > size // 2) & (lengths <= size - small)
        rest = (lengths >= small) & (lengths <= size // 2)
        over = (lengths * n)[rest].sum() - (size * n[half].sum() - (lengths * n)[half].sum())
        best = max(best, int(alone + n[half].sum() + max(0, -(-over // size))))
    return best


def sums(pieces: Filling) -> int:
    """Lengths that some of ``pieces`` have together, as the bits of a number."""
    found = 1
    for length, n in pieces:
        while n:
            part = (n + 1) // 2
            found |= found << part * length
            n -= part
    return found


def dominated(chosen: Filling, empty: int, left: dict[int, int], open_: int) -> bool:
    """Whether some unused piece can take the place of pieces that are no longer than it together.

    ``empty`` is the room that ``chosen`` leaves; the bits of ``open_`` are the lengths that have pieces in ``left``.
    """
    own = sum(1 << length for length, _ in chosen)
    if sums((*chosen, (1, empty))) & open_ & ~own:
        return True
    return any(left[x] > n and sums((*(c for c in chosen if c[0] != x), (1, empty))) >> x & 1 for x, n in chosen)


def completions(left: dict[int, int], open_: int, free: int, waste: range, steps: list[int]) -> Iterator[Filling]:
    """Undominated ways to fill ``free`` that leave an amount in ``waste`` empty, long pieces first.

    Each step of the search takes one from ``steps[0]``; it ends when none are left.
    """
    least, total, rest = (open_ & -open_).bit_length() - 1, 0, open_
    below = {}  # length of all pieces up to each length, while they can't fill the bin
    while rest and total < free:
        length = (rest & -rest).bit_length() - 1
        total += length * left[length]
        below[length] = total
        rest &= rest - 1
    stack = [(open_.bit_length(), 0, free, ())]
    while stack and steps[0] > 0:
        steps[0] -= 1
        length, each, room, chosen = stack.pop()
        if each:
            if room - (each - 1) * length >= 2 * least:
                stack.append((length, each - 1, room, chosen))  # tried last
            room, chosen = room - each * length, (*chosen, (length, each))
        shorter = (open_ & ((1 << min(length, room + 1)) - 1)).bit_length() - 1
        if shorter > 0:
            if room - below.get(shorter, room) < waste.stop:  # else all that is left can't fill it
                stack.append((shorter, min(left[shorter], room // shorter), room, chosen))
        elif room in waste and not dominated(chosen, room, left, open_):
            yield chosen


def pack_within(counts: dict[int, int], size: int, spare: int, steps: list[int]) -> list[tuple[Filling, int]] | None:
    """A packing that leaves at most ``spare`` empty in all its bins, or None if there is none or ``steps`` run out.

    The bin of the longest piece left is filled in every undominated way, the fullest first, and each filling is
    repeated as often as the pieces allow, then less often.  All branches share the counts of the pieces left.
    """
    left = dict(counts)
    closed: set[Filling] = set()  # fillings whose every number of repeats is tried above or beside a branch

    def branches(open_: int, spare: int) -> Iterator[tuple[Filling, int, int, int]]:
        longest = open_.bit_length() - 1
        others = open_ if left[longest] > 1 else open_ ^ 1 << longest
        tried, low = [], 0
        while low <= min(spare, size - longest):
            waste = range(low, min(spare, 4 * low) + 1)
            left[longest] -= 1
            for chosen in completions(left, others, size - longest, waste, steps):
                left[longest] += 1
                use = Counter(dict(chosen)) + Counter([longest])
                filling = tuple(sorted(use.items(), reverse=True))
                if filling not in closed:
                    closed.add(filling)
                    tried.append(filling)
                    wasted = size - sum(x * k for x, k in filling)
                    most = min(left[x] // k for x, k in filling)
                    for times in range(min(most, spare // wasted) if wasted else most, 0, -1):
                        for x, k in filling:
                            left[x] -= k * times
                        yield filling, times, open_ ^ sum(1 << x for x in use if not left[x]), spare - wasted * times
                        for x, k in filling:
                            left[x] += k * times
                left[longest] -= 1
            left[longest] += 1
            low = waste.stop
        closed.difference_update(tried)

    path: list[tuple[Filling, int]] = []
    nodes = [branches(sum(1 << x for x in counts), spare)]
    while nodes and steps[0] > 0:
        step = next(nodes[-1], None)
        if step is None:
            nodes.pop()
            if path:
                path.pop()
            continue
        path.append(step[:2])
        if not step[2]:
            return path
        nodes.append(branches(*step[2:]))
    return None


def plan_bins(counts: dict[int, int], size: int, steps: int = 100_000) -> list[tuple[Filling, int]]:
    """Fillings and their repeats that hold ``counts`` pieces per length in few bins.

    Best fit gives the first solution.  While it needs more bins than the lower bound, a depth-first search looks for
    a packing with one bin less.  Packing is NP-hard, so the search ends after ``steps``.
    """
    counts = {x: n for x, n in counts.items() if n}
    best, bound = best_fit(counts, size), fewest(counts, size)
    total = sum(x * n for x, n in counts.items())
    left_steps = [steps]
    while (n_best := sum(t for _, t in best)) > bound:
        better = pack_within(counts, size, (n_best - 1) * size - total, left_steps)
        if better is None:
            break  # no packing with fewer bins, or out of steps
        best = better
    return best


def slots(plan: list[tuple[Filling, int]], counts: dict[int, int]) -> np.ndarray:
    """Where the pieces go, in order of length: columns first position, length, pieces a bin, first bin, offset."""
    at, total = {}, 0
    for length in sorted(counts):
        at[length], total = total, total + counts[length]
    rows, first = [], 0
    for filling, times in plan:
        offset = 0
        for length, each in filling:
            rows.append((at[length], length, each, first, offset))
            at[length] += each * times
            offset += length * each
        first += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


# ------------------------------------------------------------------ documents ---

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write each byte as a character: itself if it prints, else one from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder:
    """Ids of texts, encoding each distinct word once.

    Meant for byte-level tokenizers that ignore case, drop white space, never join words across it, and
    part letters from other characters: a text's ids are then those of its words in order.  Words of small Latin
    letters go to the model directly, all others through the whole tokenizer.  ``kept`` limits the
    words remembered, not those encoded.
    """

    def __init__(self, tokenizer: str, kept: int = 400_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.kept, self.known = kept, {}

    def learn(self, word: bytes) -> bytes:
        """Ids of a word not seen before."""
        text = word.decode("utf-8", "replace")
        body = text.rstrip(PUNCTUATION)
        if body and body.isalpha() and body.islower() and max(body) < "\u0250":
            if body != text:
                letters, rest = body.encode(), text[len(body):].encode()
                ids = (self.known.get(letters) or self.learn(letters)) + (self.known.get(rest) or self.learn(rest))
            else:
                signs = word.decode("latin-1").translate(BYTE_SIGNS)
                ids = np.array([t.id for t in self.model.tokenize(signs)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.known[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of ``text``."""
        if len(self.known) > self.kept:
            self.known.clear()
        words = text.lower().split()  # of ASCII letters only; the tokenizer lowers the others
        known = self.known
        for word in set(words):
            if word not in known:
                self.learn(word)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder: Python workers are reused, and so are the words that they know."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, with_ids: bool = True) -> DataFrame:
    """Tokens of every document in pieces of at most ``size``: ``doc_id, piece, start, length, ids_crc32``.

    ``tokenizer`` is the JSON text of a word-wise tokenizer.  Every document ends with the id 1, so a null or
    empty text is one piece of one token.  ``ids`` holds the piece's ids as little-endian 32-bit integers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())][:len(names)])

    def run(batches):
        encoder = word_encoder(tokenizer)
        for b in batches:
            rows, held = [], 0
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids = encoder.ids(text.as_py() or b"") + END.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
                    held += len(part)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return text_bytes(docs).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else ""))


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with a place in a sequence: ``sequence_id`` from 0 and ``offset``.

    Needs the columns ``doc_id, piece, length`` (1 to ``size``); all others are kept.  Repeated and null ids
    are pieces of their own.  No pieces give no rows.
    """
    row = materialize(pieces.select("doc_id", "piece", "length", F.struct(*pieces.columns).alias("row")))
    counts = {r["length"]: r["n"] for r in row.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most size
    places = slots(plan_bins(counts, size), counts)
    placed = prefix_sum(row, [F.col(c) for c in ("length", "doc_id", "piece")], out_col="at")

    def locate(batches):
        for b in batches:
            at = b["at"].to_numpy(zero_copy_only=False)
            first, length, each, base, offset = places[np.searchsorted(places[:, 0], at, "right") - 1].T
            nth = at - first
            yield pa.RecordBatch.from_arrays(
                [b["row"], pa.array(base + nth // each), pa.array(offset + nth % each * length)], ["row", "s", "o"])

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    found = placed.select("at", "row").mapInArrow(
        locate, f"row {row.schema['row'].dataType.simpleString()}, s long, o long")
    return found.select(*[F.col("row")[c].alias(c) for c in kept], F.col("s").alias("sequence_id"), F.col("o").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, from packed pieces with ``ids``: ``sequence_id, n_tokens, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``size`` pieces a sequence
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    return joined.select("sequence_id", "n_tokens", F.aggregate(
        "parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))
