"""Chat formatting with minimum-cost role repair.

A legal conversation is an optional system turn, then user and assistant turns
in alternation. Dynamic programming over this automaton finds the cheapest way
to make a conversation legal: a turn may be merged into the one before, given
another role, or preceded by an empty turn. The repaired turns are rendered
with role markers.

The costs of a stretch of turns, from any state to any state, form a small
matrix. Turns are sorted by range, so a long conversation lies in several
partitions: these matrices connect the stretches, and no task needs a whole
conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge.llm.corpus import table
from linkgauge.runtime import materialize, shuffle_partitions

ROLES = ("system", "user", "assistant")
OTHER_NAMES = {"developer": "system", "human": "user", "prompter": "user", "customer": "user", "bot": "assistant",
               "ai": "assistant", "gpt": "assistant", "model": "assistant", "agent": "assistant"}
MERGE, RELABEL, LABEL_UNKNOWN, INSERT = 2, 5, 1, 4
"""Costs of the repairs; giving a role to a turn without a known one is cheap."""

CHUNK_TURNS = 10_000
"""Turns of a conversation in one row; the next ones continue in further rows."""

TURN_START, TURN_END, MERGED = "<|im_start|>", "<|im_end|>\n", "\n\n"

# States are the role of the last turn: 0 none, then as in ROLES. The next turn may have these roles.
_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_STATES = range(4)
_NEVER = 1 << 40


def _steps(role: int) -> dict[tuple[int, int], tuple[int, int]]:
    """Cheapest cost and action from state to state for a turn of ``role`` (0: unknown).

    An action is the role that the turn gets, plus 4 times the role of an empty
    turn inserted before it, or plus 16 if it is merged into the turn before.
    """
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for state in _STATES:
        for new in (1, 2, 3):
            label = 0 if new == role else RELABEL if role else LABEL_UNKNOWN
            ways = [(label, new)] if new in _NEXT[state] else []
            ways += [(label + INSERT, new + 4 * empty) for empty in _NEXT[state] if new in _NEXT[empty]]
            ways += [(label + MERGE, new + 16)] if new == state else []
            if ways:
                found[state, new] = min(ways)
    return found


def _stretch(roles: list[int], starts: Iterable[int]) -> tuple[list[list[int]], dict[tuple[int, int], list[int]]]:
    """Costs of a stretch from each of ``starts`` to each state, and the actions of each such way."""
    steps = [_steps(role) for role in range(4)]
    costs, ways = [[_NEVER] * 4 for _ in _STATES], {}
    for start in starts:
        cost, back = [0 if s == start else _NEVER for s in _STATES], []
        for role in roles:
            best = [(_NEVER, 0, 0)] * 4
            for (a, b), (price, action) in steps[role].items():
                best[b] = min(best[b], (cost[a] + price, a, action)) if cost[a] < _NEVER else best[b]
            back.append(best)
            cost = [c for c, _, _ in best]
        costs[start] = cost
        for end in _STATES:
            if cost[end] < _NEVER:
                actions, state = [], end
                for best in reversed(back):
                    actions.append(best[state][2])
                    state = best[state][1]
                ways[start, end] = actions[::-1]
    return costs, ways


def _closing(state: int) -> int:
    """A conversation may end after a user's or an assistant's turn; after a system turn an empty user turn follows."""
    return {0: _NEVER, 1: INSERT, 2: 0, 3: 0}[state]


def _connected(stretches: list[list[list[int]]]) -> list[tuple[int, int]]:
    """Start and end state of each stretch on the cheapest way through a whole conversation."""
    cost, back = [0, _NEVER, _NEVER, _NEVER], []
    for costs in stretches:
        best = [min((cost[a] + costs[a][b], a) for a in _STATES) for b in _STATES]
        back.append([a for _, a in best])
        cost = [c for c, _ in best]
    state, found = min(_STATES, key=lambda s: cost[s] + _closing(s)), []
    for before in reversed(back):
        found.append((before[state], state))
        state = before[state]
    return found[::-1]


def _repair_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Actions for the sorted turns ``key, role_number`` of one partition, as ``ways`` by start and end state.

    ``place`` counts the turns of the same conversation before each turn, ``last`` marks the one without a successor.

    The first and last conversation may go on in other partitions, so all
    their ways are given, and on their first turn their ``costs``.
    """
    held: list[tuple] = []

    def flush(border: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b for b, _, _ in held]).combine_chunks().to_batches()
        roles = [r for _, _, part in held for r in part]
        costs, ways = _stretch(roles, _STATES if border else [0])
        if not border:
            end = min(_STATES, key=lambda s: costs[0][s] + _closing(s))
            listed = [[action] for action in ways[0, end]]
            ends = [[end]] * len(roles)
        else:
            none = [0] * len(roles)
            listed = [list(x) for x in zip(*(ways.get((a, b), none) for a in _STATES for b in _STATES))]
            ends = [[]] * len(roles)
        flat = [len(roles), *(c for row in costs for c in row)] if border else None
        at = 0
        for batch in rows:
            n = batch.num_rows
            first = [flat if at == 0 else None, *[None] * (n - 1)]
            last = [False] * (n - 1) + [at + n == len(roles)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(listed[at:at + n], pa.list_(pa.int32())), pa.array(ends[at:at + n], pa.list_(pa.int32())),
                 pa.array(first, pa.list_(pa.int64())), pa.array(range(at, at + n), pa.int64()), pa.array(last)],
                [*batch.schema.names, "ways", "ends", "costs", "place", "last"])
            at += n
        held.clear()

    first = True
    for batch in batches:
        keys, roles = batch.column("key").to_pylist(), batch.column("role_number").to_pylist()
        start = 0
        for k in range(len(keys)):
            if held and start == k and keys[k] != held[-1][1] or k > start and keys[k] != keys[start]:
                if k > start:
                    held.append((batch.slice(start, k - start), keys[start], roles[start:k]))
                yield from flush(border=first)
                first, start = False, k
        if len(keys) > start:
            held.append((batch.slice(start), keys[start], roles[start:]))
    if held:
        yield from flush(border=True)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Repaired and rendered conversations: ``conv_id, chunk, n_turns, n_repairs, text``.

    Every ``CHUNK_TURNS`` turns of a conversation are one row, nearly always only
    that with chunk 0. The texts of further chunks follow each other without a
    separator, and an empty turn that the end needs is added to the last one. Turns are taken in the order of ``turn_col``; those with
    equal numbers in a fixed order, those without one last. Rows without an id form
    one conversation, null texts are empty turns, repeated rows are turns
    like others, and an empty table gives no rows. Turn markers inside a text are
    broken up by a space.
    """
    role = F.lower(F.trim(role_col))
    for other, name in OTHER_NAMES.items():
        role = F.when(role == other, name).otherwise(role)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("key"),
        F.col(turn_col).alias("turn"), F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), role), F.lit(0)).cast("int").alias("role_number"),
        F.regexp_replace(text, r"<\|(?=im_)", "<| ").alias("text")).withColumn("_tie", F.monotonically_increasing_id())
    order = ["key", F.col("turn").asc_nulls_last(), "role_number", F.xxhash64("text"), "_tie"]
    ranged = (rows.repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
              .drop("_tie", "turn").withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    schema = T.StructType([*ranged.schema]).add("ways", T.ArrayType(T.IntegerType())).add(
        "ends", T.ArrayType(T.IntegerType())).add("costs", T.ArrayType(T.LongType())).add("place", "long").add("last", "boolean")
    solved = materialize(ranged.mapInArrow(_repair_sorted, schema), "repaired-turns")

    # At most two conversations of each partition reach its border.
    stretches: dict[str, list] = {}
    for r in solved.filter("costs is not null").select("key", "part", "costs").orderBy("key", "part").collect():
        stretches.setdefault(r["key"], []).append(
            (r["part"], r["costs"][0], [r["costs"][4 * s + 1:4 * s + 5] for s in _STATES]))
    ties = []
    for key, parts in stretches.items():
        before = 0
        for (part, n, _), (start, end) in zip(parts, _connected([costs for _, _, costs in parts])):
            ties.append((key, part, before, start, end, part == parts[-1][0]))
            before += n
    ties = turns.sparkSession.createDataFrame(ties, "key string, part int, before long, start int, end int, closes boolean")
    known = solved.join(F.broadcast(ties), ["key", "part"], "left").withColumn(
        "chunk", F.floor((F.coalesce("before", F.lit(0)) + F.col("place")) / CHUNK_TURNS).cast("int"))

    action = F.when(F.col("start").isNull(), F.col("ways")[0]).otherwise(F.col("ways")[F.col("start") * 4 + F.col("end")])
    known = known.withColumn("action", action).withColumn("merged", F.col("action") >= 16).withColumn(
        "new", F.col("action") % 4).withColumn("empty", F.when(F.col("merged"), 0).otherwise(F.floor(F.col("action") / 4)))
    name = F.array(*map(F.lit, ROLES))
    opening = F.concat(F.when(F.col("empty") > 0, F.concat(F.lit(TURN_START), F.get(name, F.col("empty").cast("int") - 1), F.lit("\n" + TURN_END)))
                       .otherwise(""), F.lit(TURN_START), F.get(name, F.col("new") - 1), F.lit("\n"))
    repairs = F.col("merged").cast("int") + (F.col("empty") > 0).cast("int") + (F.col("new") != F.col("role_number")).cast("int")
    grouped = known.groupBy("key", "chunk").agg(
        F.first("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_turns"),
        F.sum(repairs).alias("n_repairs"), F.max_by(F.coalesce("end", F.col("ends")[0]), "at").alias("end"),
        F.bool_or(F.col("last") & F.coalesce("closes", F.lit(True))).alias("closes"),
        F.array_sort(F.collect_list(F.struct("at", "merged", opening.alias("opening"), "text"))).alias("turns"))
    # A turn is closed by the one that follows it, so that a later chunk may still merge into it.
    pieces = F.transform("turns", lambda t, i: F.concat(
        F.when(t["merged"], MERGED).otherwise(F.concat(F.when((i > 0) | (F.col("chunk") > 0), TURN_END).otherwise(""), t["opening"])), t["text"]))
    extra = F.col("closes") & (F.col("end") == 1)
    closing = F.concat(F.when(F.col("closes"), TURN_END).otherwise(""),
                       F.when(extra, f"{TURN_START}user\n{TURN_END}").otherwise(""))
    return grouped.select("conv_id", "chunk", "n_turns", (F.col("n_repairs") + extra.cast("int")).alias("n_repairs"),
                          F.concat(F.array_join(pieces, ""), closing).alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All ``conversations``, made legal and rendered for training."""
    return format_chats(table(spark, folder, "conversations"))
