"""Chat turns from raw transcripts by a hidden Markov model over their lines.

The hidden state of a line is its speaker's role and whether it begins a turn.  What
shows is a speaker marker, if any ("User:", "### Assistant", "[bot]"), and how the line looks.
Markers may be missing or odd; Viterbi recovers the likeliest roles of a whole transcript.
Then turns are rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jsonloom.llm.tables import add_columns

ROLES = ("system", "user", "assistant")
# Names that transcripts give to the speakers of each role.
SPEAKERS = {"system": "system instructions prompt", "user": "user human question customer q me you",
            "assistant": "assistant ai bot answer agent model a gpt"}
_ROLE = {name: role for role, names in SPEAKERS.items() for name in names.split()}
_NAMES = "|".join(sorted(_ROLE, key=len, reverse=True))
# A marker is a name with a colon, or one set off by signs: "### Human", "[bot]", "<|user|>", "**AI**".
MARKER = re.compile(rf"\s*(?:(?:#+\s*|\*\*|\[|<\|?)({_NAMES})(?:\*\*|\]|\|?>)?\s*(?::|$|(?<=[\]>*]))|({_NAMES})\s*:)"
                    r"(?:\*\*)?\s*", re.I)
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
LOOKS = 16  # kinds of lines by length, question mark and blank line before


def look(line: str, after_blank: bool) -> int:
    """The kind of a line without its marker."""
    size = min(3, len(line) // 60)
    return size * 4 + line.rstrip().endswith("?") * 2 + after_blank


def split_marker(line: str) -> tuple[str | None, str]:
    """The role that a line's marker names, and the line without it."""
    m = MARKER.match(line)
    return (_ROLE[(m[1] or m[2]).lower()], line[m.end():]) if m else (None, line)


class Model:
    """Log-probabilities of first states, steps, looks and markers."""

    def __init__(self, first: np.ndarray, steps: np.ndarray, looks: np.ndarray, marked: float = 0.8,
                 renamed: float = 0.005):
        self.first, self.steps, self.looks = np.log(first), np.log(steps), np.log(looks)
        self.marker = {(None, True): np.log([1 - marked if begins else 0.999 for _, begins in STATES])}
        by_chance = 0.0005  # text that merely reads like a marker, as "Answer: 42"
        for seen in ROLES:
            for usual in (True, False):
                self.marker[seen, usual] = np.log([
                    (marked * (1 if usual else renamed) if role == seen else (1 - marked) * by_chance)
                    if begins else by_chance for role, begins in STATES])

    def roles(self, text: str) -> list[tuple[str, bool, str]]:
        """Role, whether a turn begins, and contents of every line.

        Only a marker that begins a turn of its role is taken off.  A transcript mostly keeps to one
        marker a role and one kind of signs, so others are more likely text.
        """
        lines, blank, alone = [], True, False
        names: dict[str | None, str] = {}
        for line in text.split("\n"):
            role, rest = split_marker(line)
            usual = True
            if role:
                marker = "".join(line[:len(line) - len(rest)].lower().split())
                sign = "" if marker[0].isalpha() else marker[0]
                usual = names.setdefault(None, sign) == sign and names.setdefault(role, marker) == marker
            shown = self.marker[role, usual]
            if role is None or rest:  # a marker on a line of its own tells nothing of the speaker's lines
                shown = shown + self.looks[:, look(rest, blank)]
            if alone and role is None:  # what follows it is its turn
                shown[::2] += np.log(1e-9)
            lines.append((role, line, rest, shown))
            blank = not line.strip()
            alone = not rest.strip() and (alone or role is not None)
        score, back = None, []
        for *_, shown in lines:
            if score is None:
                score = self.first + shown
            else:
                ways = score[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0) + shown
        state = int(score.argmax())
        path = [state]
        for ways in reversed(back):
            path.append(state := int(ways[state]))
        return [(*STATES[s], rest if STATES[s] == (role, True) else line)
                for s, (role, line, rest, _) in zip(reversed(path), lines)]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The turns of a transcript; turns without contents are left out."""
        out: list[tuple[str, list[str]]] = []
        for role, begins, line in self.roles(text or ""):
            if begins or not out:
                out.append((role, []))
            out[-1][1].append(line)
        joined = [{"role": r, "text": "\n".join(ls).strip()} for r, ls in out]
        return [t for t in joined if t["text"]]


def shares(counts: np.ndarray, rare: float = 0.01) -> np.ndarray:
    """Counts as shares of their row, of which ``rare`` is dealt evenly.

    What never occurred keeps the same probability however much was counted.
    """
    total = counts.sum(axis=-1, keepdims=True)
    even = 1 / counts.shape[-1]
    return (1 - rare) * np.where(total > 0, counts / np.maximum(total, 1), even) + rare * even


def model_of(first: np.ndarray, steps: np.ndarray, looks: np.ndarray) -> Model:
    """The model of counted first roles, steps between roles, and looks of lines by state.

    Turns follow each other with or without a blank line between, which their texts do not tell, so
    both are as likely before a turn.  A speaker follows themselves only as often as counted.
    """
    begins, goes_on = looks[::2].sum(axis=1), looks[1::2].sum(axis=1)
    stay = shares(np.stack([begins, goes_on], axis=1))[:, 1]
    looks = looks.copy()
    looks[::2] = looks[::2].reshape(len(ROLES), -1, 2).mean(axis=2).repeat(2, axis=1)
    turn = shares(steps)
    own = np.arange(len(ROLES))
    turn[own, own] = steps[own, own] / np.maximum(steps.sum(axis=1), 1)
    moves = np.full((len(STATES), len(STATES)), 1e-9)
    for a in range(len(STATES)):
        moves[a, a // 2 * 2 + 1] += stay[a // 2]
        moves[a, ::2] += (1 - stay[a // 2]) * turn[a // 2]
    start = np.full(len(STATES), 1e-9)
    start[::2] += shares(first)
    return Model(start, moves, shares(looks))


def fit_model(conversations: DataFrame) -> Model:
    """Learn steps between roles and the looks of their lines from labelled turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Everything is counted where the turns lie; only
    the counts, a few hundred numbers, come to the driver.  Other roles and null texts are left out.
    """
    known = conversations.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull()
                                & F.col("conv_id").isNotNull() & F.col("turn").isNotNull())

    def count(batches):
        seen: Counter = Counter()
        for b in batches:
            for role, text in zip(b["role"].to_pylist(), b["text"].to_pylist()):
                blank, state = False, 2 * ROLES.index(role)
                for k, line in enumerate(text.split("\n")):
                    seen[state + (k > 0), look(line, blank)] += 1
                    blank = not line.strip()
        yield pa.RecordBatch.from_pylist([{"state": s, "look": k, "n": n} for (s, k), n in seen.items()], schema=pa.schema(
            [("state", pa.int32()), ("look", pa.int32()), ("n", pa.int64())]))

    looks = np.zeros((len(STATES), LOOKS))
    for r in known.select("role", "text").mapInArrow(count, "state int, look int, n long").groupBy(
            "state", "look").agg(F.sum("n").alias("n")).collect():
        looks[r.state, r.look] += r.n
    # The turn before is found by its number, so a very long conversation needs no task of its own.
    turns = known.select("conv_id", "turn", "role").distinct()
    before = turns.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    steps = np.zeros((len(ROLES), len(ROLES)))
    first = np.zeros(len(ROLES))
    for r in turns.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect():
        if r.before is None:
            first[ROLES.index(r.role)] += r["count"]
        else:
            steps[ROLES.index(r.before), ROLES.index(r.role)] += r["count"]
    return model_of(first, steps, looks)


def render(turns: list[dict[str, str]]) -> str:
    """Turns in canonical form: a role line, the text, an end line."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """Add ``turns`` (role and text) and ``chat``, the canonical rendering, to each transcript.

    The transcript is in the column ``text``; null and empty ones have no turns.  All columns and rows stay;
    columns named ``turns`` and ``chat`` are replaced.
    """
    turn = StructType([StructField("role", StringType()), StructField("text", StringType())])
    arrow = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def both(texts):
        found = [model.turns(t) for t in texts]
        return [found, [render(t) for t in found]]

    return add_columns(transcripts, "text", [("turns", ArrayType(turn), arrow), ("chat", StringType(), pa.string())],
                       lambda: both)
