"""Repairing the structure of chat conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns that came damaged are kept, given another role or deleted, and
missing ones are inserted, so that the conversation is sound again at the least cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: What a turn's code holds: its role (0 for any other), and whether it is cut off or has to go.
ROLES = {"s": 1, "u": 2, "a": 3}
CUT_OFF, MUST_GO = 4, 8

#: Stands for a missing turn number, which comes first.
MISSING = np.iinfo(np.int64).min

_SPACES = " \t\n\x0b\x0c\r"
# What may come after nothing, a system, a user and an assistant turn: the next state by role.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{1: _SYSTEM, 2: _USER}, {2: _USER}, {3: _ASSISTANT}, {2: _USER}]
#: Where a new turn leads from each state: to the one role that may be missing there.
_NEW = [_USER, _USER, _ASSISTANT, _USER]

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIR = [*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("key", pa.int64()), ("role", pa.string())])))]
_REPAIR_SQL = ", ".join(f"{name} long" for name in _COUNTS) + ", audit string, repaired array<struct<key: long, role: string>>"


def _edits(codes: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a node, by initial: ``(initial, cost, next node)``.

    A node is four times the number of turns done plus the state reached.
    """
    at, state = divmod(node, 4)
    if at < len(codes):
        code = codes[at]
        yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * at + _NEW[state]
        if not code & MUST_GO:
            extra = TRUNCATED if code & CUT_OFF else 0
            if (kept := _NEXT[state].get(code & 3)) is not None:
                yield "K", extra, 4 * at + 4 + kept
            yield "R", REROLE + extra, 4 * at + 4 + _NEW[state]
    else:
        yield "I", INSERT, 4 * at + _NEW[state]


def auction_prices(codes: bytes) -> list[int]:
    """The price of every node: what the cheapest edits from there to a sound end cost.

    An auction finds the shortest paths. A path grows from its first node along an
    edit whose cost makes up the difference in price between its two ends. Where there
    is none, the node's price rises to that of its best edit and the path draws back by
    a node. It is done at a node whose price is final, and then so are all prices on it.
    Paths start from the last nodes first, at the least price after the next turn, so
    that each is short and its prices rise little however long the conversation.
    """
    last = 4 * len(codes)
    price, final = [0] * (last + 4), [False] * (last + 4)
    final[last + _START] = final[last + _ASSISTANT] = True
    for first in range(last + 3, -1, -1):
        if first % 4 == 3 and first < last:
            price[first - 3 : first + 1] = [min(price[first + 1 : first + 5])] * 4
        path = [first]
        while not final[path[-1]]:
            node = path[-1]
            best, following = min((cost + price[to], to) for _, cost, to in _edits(codes, node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        for node in path:
            final[node] = True
    return price


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones the first in ASCII order.

    Edits that just make up the difference in price lie on a cheapest path, so the
    least initial among them is taken at every node.
    """
    price, node, audit = auction_prices(codes), 0, []
    while price[node] or node < 4 * len(codes):
        initial, _, node = min(e for e in _edits(codes, node) if price[node] == e[1] + price[e[2]])
        audit.append(initial)
    return price[0], "".join(audit)


_remembered = lru_cache(100_000)(cheapest_edits)


def _repair(turn: np.ndarray, key: np.ndarray, code: np.ndarray) -> tuple:
    """The columns of a repair, for one conversation's turns in order."""
    blank = code & MUST_GO != 0
    repeated = np.ones(len(key), bool)
    repeated[np.unique(key, return_index=True)[1]] = False
    duplicate = repeated & ~blank
    cut_off = (code & CUT_OFF != 0) & ~blank & ~duplicate
    role = code & 3
    pairs = role[:-1] * 4 + role[1:]
    legal = np.isin(pairs, [4 * ROLES[a] + ROLES[b] for a, b in ("su", "ua", "au")])
    numbers = np.unique(turn[turn != MISSING])
    gaps = int(numbers[-1]) - int(numbers[0]) + 1 - len(numbers) if len(numbers) else 0
    codes = (role | np.where(cut_off, CUT_OFF, 0) | np.where(blank | duplicate, MUST_GO, 0)).astype(np.uint8).tobytes()
    cost, audit = (_remembered if len(codes) <= 64 else cheapest_edits)(codes)
    repaired, at, state = [], 0, _START
    for edit in audit:
        if edit != "D":
            state = _NEXT[state][codes[at] & 3] if edit == "K" else _NEW[state]
            role_now = None if edit == "K" else "user" if state == _USER else "assistant"
            repaired.append({"key": None if edit == "I" else int(key[at]), "role": role_now})
        at += edit != "I"
    return gaps, int(blank.sum()), int(duplicate.sum()), int(cut_off.sum()), len(pairs) - int(legal.sum()), cost, audit, repaired


def _coded(turns: DataFrame) -> DataFrame:
    """Turns with what repairing needs to know of them: ``key`` stands for role and text, ``code`` for their state."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    seen = F.rtrim(text, F.lit(_SPACES))
    kind = F.lit(0)
    for initial, number in ROLES.items():
        kind = F.when(F.left(role, F.lit(1)) == initial, number).otherwise(kind)
    cut_off = F.when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT_OFF)
    return turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(int(MISSING))).alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("key"), F.when(seen == "", kind + MUST_GO).otherwise(kind + cut_off).cast("int").alias("code"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Turns are taken by number, missing numbers first, and those of one number by role
    and then in a fixed order. A turn's first fault counts: ``blank`` text, a
    ``duplicate`` of an earlier role and text, or ``truncated`` (the last visible
    character is not ``.!?``). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours that may not follow each other. Keeping a turn is free, giving it the
    role of user or assistant costs 2, deleting it 3 and inserting an empty one 2; blank
    turns and duplicates must go, and a truncated turn that stays costs 1. ``cost`` is
    the least total, ``audit`` the initials of the edits and ``repaired`` the turns left:
    the ``key`` of their role and text (null for a new turn) and their ``role`` if it is new.

    Null roles and texts count as empty, and a null ``conv_id`` is a conversation of its
    own. Texts stay where they are: a conversation's turns meet in one task with a few
    bytes each, as its edits do in one row.
    """
    coded = _coded(turns)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_type, conversations in _whole_conversations(rows):
            done = [(conv_id, *_repair(*columns)) for conv_id, *columns in conversations]
            schema = pa.schema([("conv_id", id_type), *_REPAIR])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)

    ordered = coded.select("conv_id", "turn", "role", "key", "code").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key")
    return ordered.drop("role").mapInArrow(batches, f"conv_id {coded.schema['conv_id'].dataType.simpleString()}, {_REPAIR_SQL}")


def _whole_conversations(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
    """``conv_id, turn, key, code`` of each conversation in ordered rows, once its last row is read."""
    parts, id_type = [], None
    for batch in rows:
        id_type, ids = batch.column("conv_id").type, batch.column("conv_id").to_pylist()
        columns = [batch.column(name).to_numpy() for name in ("turn", "key", "code")]
        starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
        done = []
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            if parts and parts[0][0] != ids[start]:
                done.append(_joined(parts))
                parts = []
            parts.append((ids[start], *(c[start:stop] for c in columns)))
        yield id_type, done
    if parts:
        yield id_type, [_joined(parts)]


def _joined(parts: list[tuple]) -> tuple:
    conv_id, *columns = zip(*parts)
    return conv_id[0], *map(np.concatenate, columns)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns that repairs leave, numbered from 0.

    ``repairs`` comes from :func:`repair_conversations` of the same ``turns``. Texts
    are joined turn by turn, so those of a long conversation are spread over many tasks.
    """
    left = repairs.select("conv_id", F.posexplode("repaired").alias("position", "turn")).select("conv_id", "position", "turn.key", F.col("turn.role").alias("new_role"))
    # Only the first of turns with the same role and text can be left.
    texts = _coded(turns).groupBy(F.col("conv_id").alias("_conv_id"), F.col("key").alias("_key")).agg(F.min("role").alias("role"), F.min("text").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("key") == F.col("_key"))
    return left.join(texts, same, "left").select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
