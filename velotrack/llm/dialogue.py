"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns can be kept (K), given
another role (R) or deleted (D), and empty turns inserted (I).  The cheapest
edits are a shortest path through the turns with four states, by what came last:

    0 nothing yet   1 a system turn   2 a user turn   3 an assistant turn

A conversation can be longer than a task should hold, so it is cut into chunks
that are worked on at once (Maleki, Musuvathi and Mytkowicz, "Parallelizing
Dynamic Programming through Rank Convergence", 2014).  Walking backwards, each
chunk starts from a guess of the costs that still follow it.  Passes then redo
the chunks whose guess was wrong, until none differs by more than a constant,
which does not change the best edits; after a few turns nearly every guess gives
the same costs, so few passes are needed.  With the right costs at hand, a walk
forwards picks the first letter among the cheapest edits of every turn.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.functions.shipping import ship_by_value
from velotrack.llm.ordering import numbered
from velotrack.llm.stored import written

ship_by_value(__name__)

CHUNK_TURNS = 1 << 14
DELETE, INSERT, NEW_ROLE, TRUNCATED = 4, 3, 3, 3
# State after an inserted or re-roled turn, and the role it has, by state before.
NEXT = (2, 2, 3, 2)
NEW_ROLES = ("user", "user", "assistant", "user")
# State after a kept turn by its role's initial and the state before.
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
FAULTS = {"b": "blank", "d": "duplicate"}
SPACE = " \t\n\x0b\f\r"
Costs = tuple[int, int, int, int]
# At the end, only nothing or an assistant turn may have come last.
END: Costs = (0, 2 * INSERT, INSERT, 0)

REPAIRED = "turn long, edit string, fault string, old_role string, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Repairer:
    """Steps of the shortest path; equal ones are worked out once.

    A turn is a letter: b blank, d duplicate, else its role's initial (o for
    other roles), in upper case when it is truncated.
    """

    def __init__(self) -> None:
        self._back: dict[tuple, tuple] = {}
        self._choices: dict[tuple, tuple] = {}

    def _edits(self, turn: str, state: int, after: Costs) -> Iterator[tuple[int, str, int]]:
        """(cost from here on, letter, next state) of every edit of a turn itself."""
        yield DELETE + after[state], "D", state
        if turn not in FAULTS:
            extra = TRUNCATED if turn.isupper() else 0
            kept = KEPT[turn.lower()][state]
            if kept is not None:
                yield extra + after[kept], "K", kept
            yield extra + NEW_ROLE + after[NEXT[state]], "R", NEXT[state]

    def back(self, turn: str, after: Costs) -> tuple[int, Costs]:
        """Costs from before a turn, as their least and what each state has above it."""
        if (turn, after) not in self._back:
            costs = [min(self._edits(turn, state, after))[0] for state in range(4)]
            for _ in range(2):  # at most two insertions help
                costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
            least = min(costs)
            self._back[turn, after] = least, tuple(cost - least for cost in costs)
        return self._back[turn, after]

    def choices(self, turn: str, after: Costs) -> tuple[tuple[str, int], ...]:
        """By state before a turn: the first letters of the cheapest edits up to and with it, and the state then."""
        if (turn, after) not in self._choices:
            least, above = self.back(turn, after)
            found = []
            for state in range(4):
                letters = ""
                while True:
                    cost = least + above[state]
                    options = [(letter, then) for total, letter, then in self._edits(turn, state, after) if total == cost]
                    if INSERT + least + above[NEXT[state]] == cost:
                        options.append(("I", NEXT[state]))
                    letter, state = min(options)
                    letters += letter
                    if letter != "I":
                        break
                found.append((letters, state))
            self._choices[turn, after] = tuple(found)
        return self._choices[turn, after]

    def before(self, turns: str, after: Costs) -> Costs:
        """What each state before ``turns`` costs above the least."""
        for turn in reversed(turns):
            after = self.back(turn, after)[1]
        return after

    def steps(self, turns: str, after: Costs) -> list[tuple]:
        """The choices of every turn in order."""
        found = []
        for turn in reversed(turns):
            found.append(self.choices(turn, after))
            after = self.back(turn, after)[1]
        return found[::-1]


def _costs(values: Iterable[int]) -> Costs:
    return tuple(map(int, values))


def _turn_letter(role: Column, body: Column) -> Column:
    """Letter of a turn that does not repeat another; ``body`` is its text without space at the end."""
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    whole = F.substring(body, -1, 1).isin(".", "!", "?")
    return F.when(body == "", "b").when(whole, known).otherwise(F.upper(known))


def _chunks(turns: DataFrame, size: int) -> DataFrame:
    """(conv_id, chunk, turns) with a letter for each of up to ``size`` turns."""
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("index").alias("index")).select(
        F.col("conv_id").alias("_conv"), F.col("index").alias("_index"))
    judged = turns.select("conv_id", "index", "role", F.rtrim("text", F.lit(SPACE)).alias("body")).select(
        "conv_id", "index", _turn_letter(F.col("role"), F.col("body")).alias("letter"))
    judged = judged.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("index") == F.col("_index")), "left")
    letter = F.when(F.col("_index").isNull() & (F.col("letter") != "b"), "d").otherwise(F.col("letter"))
    in_order = F.array_sort(F.collect_list(F.struct("index", letter.alias("letter"))))
    return judged.groupBy("conv_id", F.floor(F.col("index") / size).alias("chunk")).agg(
        F.array_join(in_order["letter"], "").alias("turns"))


def _neighbour(chunks: DataFrame, distance: int, value: str, name: str) -> DataFrame:
    """Chunks with a column of the one ``distance`` before them in their conversation, else null."""
    other = chunks.select(F.col("conv_id").alias("_conv"), (F.col("chunk") + distance).alias("_chunk"), F.col(value).alias(name))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))
    return chunks.join(other, same, "left").drop("_conv", "_chunk")


def _extended(rows: DataFrame, columns: str) -> T.StructType:
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(columns).fields])


def _settled(chunks: DataFrame) -> DataFrame:
    """Chunks with ``after``, the costs that follow them up to a constant."""

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairer = Repairer()
        for frame in frames:
            redo = frame["guess"].notna()
            frame.loc[redo, "after"] = frame.loc[redo, "guess"]
            frame.loc[redo, "before"] = pd.Series(
                [repairer.before(turns, _costs(after)) for turns, after in zip(frame["turns"][redo], frame["after"][redo])],
                index=frame.index[redo], dtype=object)
            yield frame.drop(columns="guess")

    schema = _extended(chunks, "after array<long>, before array<long>")
    end = F.array(*map(F.lit, END)).cast("array<long>")
    none = F.lit(None).cast("array<long>")
    todo = chunks.withColumn("after", none).withColumn("before", none).withColumn("guess", end)
    while True:
        done = written(todo.mapInPandas(walk, schema), "dialogue_costs")
        seen = _neighbour(done, -1, "before", "now").withColumn("now", F.coalesce("now", end))
        todo = seen.withColumn("guess", F.when(F.col("now") != F.col("after"), F.col("now"))).drop("now")
        if todo.filter("guess is not null").isEmpty():
            return done.drop("before")


def _audited(chunks: DataFrame) -> DataFrame:
    """(conv_id, chunk, turns, audit, state): the edits of every chunk, and the state it begins in."""

    def ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairer = Repairer()
        for frame in frames:
            found = []
            for turns, after in zip(frame["turns"], frame["after"]):
                states = [0, 1, 2, 3]
                for step in repairer.steps(turns, _costs(after)):
                    states = [step[state][1] for state in states]
                found.append(states)
            yield frame.assign(ends=found)

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairer = Repairer()
        for frame in frames:
            audits = []
            for turns, after, state, last in zip(frame["turns"], frame["after"], frame["state"], frame["last"]):
                letters = []
                for step in repairer.steps(turns, _costs(after)):
                    edit, state = step[state]
                    letters.append(edit)
                while last and state in (1, 2):
                    letters.append("I")
                    state = NEXT[state]
                audits.append("".join(letters))
            yield frame.drop(columns=["after", "last"]).assign(audit=audits)

    chunks = written(chunks.mapInPandas(ends, _extended(chunks, "ends array<int>")), "dialogue_ends")
    longest, distance = chunks.agg(F.max("chunk")).first()[0] or 0, 1
    # Where a chunk ends depends on where the one before it ends: join ever longer runs of chunks.
    while distance <= longest:
        joined = _neighbour(chunks, distance, "ends", "earlier")
        through = F.transform("earlier", lambda state: F.get(F.col("ends"), state))
        chunks = written(joined.withColumn("ends", F.coalesce(through, "ends")).drop("earlier"), "dialogue_ends")
        distance *= 2
    begun = _neighbour(chunks, 1, "ends", "earlier").withColumn("state", F.coalesce(F.get("earlier", F.lit(0)), F.lit(0)))
    begun = _neighbour(begun, -1, "turns", "later").withColumn("last", F.col("later").isNull())
    return begun.select("conv_id", "chunk", "turns", "after", "state", "last").mapInPandas(
        trace, _extended(begun.select("conv_id", "chunk", "turns", "state"), "audit string"))


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The edits that make every conversation of ``turns`` sound, one row each and in order.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  A
    conversation's rows are taken by turn, null first, then by role and text, so
    reruns agree.  Null roles and texts are empty; a null conv_id is a
    conversation of its own.  A turn has the first fault that holds: blank,
    duplicate (role and text occurred before) or truncated (it ends in none of
    ``.!?``).  Blank and duplicate turns have to go; a truncated one costs extra.

    Columns: conv_id, turn, edit (K, R, D or I), fault, old_role, role and text;
    role and text are null for a deleted turn.  All but the D rows are the
    repaired conversation.  A conversation's rows follow each other within one
    partition; they stream through it, so its length takes no memory.
    """
    texts = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    rows = numbered(texts, "conv_id", [F.col("turn"), F.col("role"), F.col("digest")], "dialogue_turns").drop("size")
    audited = _audited(_settled(_chunks(rows, chunk_turns)))
    # A chunk's edits come right before its first turn.
    plans = audited.select("conv_id", (F.col("chunk") * chunk_turns).alias("index"), "turns", "audit", "state")
    both = rows.drop("digest").unionByName(plans, allowMissingColumns=True)
    key = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id"] + [part.split()[0] for part in REPAIRED.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv_id, letters, edits, state = None, iter(""), iter(""), 0

        def insert() -> None:
            nonlocal state
            out.append((conv_id, None, "I", None, None, NEW_ROLES[state], ""))
            state = NEXT[state]

        def drain() -> pa.RecordBatch:
            values = list(zip(*out)) or [()] * len(columns)
            kinds = [conv_type, pa.int64(), *[pa.string()] * 5]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, kinds)], columns)

        for batch in batches:
            conv_type = batch.schema.field("conv_id").type
            for now, turn, role, text, plan, audit, begin in zip(*[batch.column(name).to_pylist() for name in (
                    "conv_id", "turn", "role", "text", "turns", "audit", "state")]):
                if audit is not None:
                    for _ in edits:  # insertions after a conversation's last turn
                        insert()
                    conv_id, letters, edits, state = now, iter(plan), iter(audit), begin
                    continue
                while (edit := next(edits)) == "I":
                    insert()
                letter = next(letters)
                fault = FAULTS.get(letter, "truncated" if letter.isupper() else None)
                if edit == "D":
                    out.append((conv_id, turn, edit, fault, role, None, None))
                    continue
                new = role if edit == "K" else NEW_ROLES[state]
                state = KEPT[letter.lower()][state] if edit == "K" else NEXT[state]
                out.append((conv_id, turn, edit, fault, role, new, text))
            yield drain()
        for _ in edits:
            insert()
        if out:
            yield drain()

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "index", F.col("audit").isNull()).mapInArrow(
        apply, f"conv_id {key}, {REPAIRED}")


class _Report:
    """What repairing one conversation took, from its edits in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal = self.cost = self.turns = 0
        self.low = self.high = self.initial = None
        self.audit, self.digest, self.between = bytearray(), hashlib.sha256(), ""

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        if edit != "I":
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high, self.turns = turn, self.turns + 1
            if fault:
                self.counts[fault] += 1
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
        self.cost += {"D": DELETE, "I": INSERT, "R": NEW_ROLE, "K": 0}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"
        self.audit += edit.encode()

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """Per conversation, what its repair took; ``repaired`` comes straight from ``repair_conversations``.

    Columns: conv_id; gaps, the turn numbers missing between its first and last;
    the number of blank, duplicate and truncated turns; illegal, the neighbouring
    turns whose roles may not follow each other; the edits' cost; audit, their
    letters in order; and the SHA-256 of the repaired turns as ``role:text`` lines.
    """
    key = repaired.schema["conv_id"].dataType.simpleString()
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*[part.split() for part in REPORT.split(", ")])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conv_id, out, conv_type = None, None, [], None

        def drain() -> pa.RecordBatch:
            ids, rows = zip(*out)
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, conv_type), *[pa.array(v, kinds[t]) for v, t in zip(zip(*rows), types)]], ["conv_id", *names])

        for batch in batches:
            conv_type = batch.schema.field("conv_id").type
            for now, *edit in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or now != conv_id:
                    if current:
                        out.append((conv_id, current.row()))
                    current, conv_id = _Report(), now
                current.add(*edit)
            if out:
                yield drain()
        if current:
            out.append((conv_id, current.row()))
            yield drain()

    return repaired.mapInArrow(report, f"conv_id {key}, {REPORT}")
