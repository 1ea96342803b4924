"""Repair of damaged conversations: the cheapest edits that make their turns alternate again.

Edits lead through a lattice of (row, last role written) nodes. An auction finds the shortest path: a path
grows from its origin along the cheapest next step, or gives up its last node after raising that node's price.
At the end no step is cheaper than the drop in price along it, and the cheapest edit scripts are exactly
the ways to the end over steps that cost just as much as the price drops.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDGE_SPACE = " \t\n\x0b\f\r"
# States: nothing written yet, and the last role written.
START, SYSTEM, USER, ASSISTANT = range(4)
# Repaired roles read s?(ua)+ or are none at all, so a conversation ends in one of these.
FINAL = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
# Rows whose prices are settled at once, and conversations whose scripts a Python worker remembers.
BLOCK_ROWS, REMEMBERED, REMEMBERED_ROWS = 4, 50_000, 64


def _steps() -> dict[str, list[list[tuple[str, int, int, int]]]]:
    """The steps from each state for every kind of row: edit, cost, rows used up and next state.

    A row's kind is the initial of its role (``o`` for others), in upper case if its text breaks off; ``-``
    must be deleted, and an empty kind stands for the end of the rows. Steps are in the order of their initials.
    """
    steps = {}
    for kind in ["", "-", *"suaoSUAO"]:
        steps[kind] = []
        for state in range(4):
            turn = ASSISTANT if state == USER else USER
            own = [("I", INSERT_COST, 0, turn)]
            if kind:
                own.insert(0, ("D", DELETE_COST, 1, state))
            if kind not in ("", "-"):
                extra = TRUNCATED_COST * kind.isupper()
                if kind.lower() == ROLES[turn][0]:
                    own.append(("K", extra, 1, turn))
                elif kind.lower() == "s" and state == START:
                    own.append(("K", extra, 1, SYSTEM))
                own.append(("R", REROLE_COST + extra, 1, turn))
            steps[kind].append(own)
    return steps


STEPS = _steps()


def _auction(rows: list[str], prices: list[list[int]], first: int, last: int, state: int) -> None:
    """Raises the prices of rows ``first`` to ``last`` until a path from ``state`` at ``first`` leaves them.

    The prices of row ``last`` are final, or it is the end of the rows and only final states leave it.
    """
    path = [(first, state)]
    while True:
        row, state = path[-1]
        if row == last and (last < len(rows) or state in FINAL):
            return
        steps = STEPS[rows[row] if row < len(rows) else ""][state]
        cost, target = min((cost + prices[row + used][to], (row + used, to)) for _, cost, used, to in steps)
        if prices[row][state] < cost:
            prices[row][state] = cost
            if len(path) > 1:
                path.pop()
        else:
            path.append(target)


def settle_prices(rows: list[str]) -> list[list[int]]:
    """Prices of all nodes; that of the first one is the cheapest script's cost.

    The rows are settled in blocks from the end. Each starts at the least price of the next, so the rises within a
    block, and with them the work, don't grow with the conversation.
    """
    n = len(rows)
    prices = [[0] * 4 for _ in range(n + 1)]
    last = n
    for state in range(4):
        _auction(rows, prices, n, n, state)
    while last:
        first = max(0, last - BLOCK_ROWS)
        prices[first:last] = [[min(prices[last])] * 4 for _ in range(last - first)]
        for state in range(4):
            _auction(rows, prices, first, last, state)
        last = first
    return prices


def cheapest_script(rows: list[str]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost and initials of the cheapest edits, the least in ASCII order where several cost the same, and the turns
    they leave: row (None: inserted) and new role (None: its own)."""
    n, prices = len(rows), settle_prices(rows)

    def tight(row: int, state: int) -> list[tuple[str, int, int, int]]:
        return [s for s in STEPS[rows[row] if row < n else ""][state] if s[1] + prices[row + s[2]][s[3]] == prices[row][state]]

    # Nodes with a way to the end over tight steps. Insertions stay in a row, at most two in sequence.
    leads = [[False] * 4 for _ in range(n + 1)]
    leads[n] = [state in FINAL for state in range(4)]
    for row in range(n, -1, -1):
        for _ in range(3):
            for state in range(4):
                leads[row][state] |= any(leads[row + used][to] for _, _, used, to in tight(row, state))
    row, state, audit, turns = 0, START, [], []
    while row < n or state not in FINAL:
        edit, _, used, to = next(s for s in tight(row, state) if leads[row + s[2]][s[3]])
        audit.append(edit)
        if edit != "D":
            turns.append((row if used else None, None if edit == "K" else ROLES[to]))
        row, state = row + used, to
    return prices[0][START], "".join(audit), turns


_remembered = lru_cache(REMEMBERED)(cheapest_script)
SCRIPT = "struct<cost:bigint,audit:string,turns:array<struct<row:int,role:string>>>"


def _scripts(kinds: pa.Array) -> pa.Array:
    """The cheapest script of each conversation from its rows' kinds."""
    found = [(_remembered if len(k) <= REMEMBERED_ROWS else cheapest_script)(k) for k in kinds.to_pylist()]
    rows = [
        {"cost": cost, "audit": audit, "turns": [{"row": row, "role": role} for row, role in turns]} for cost, audit, turns in found
    ]
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))]))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id``, ``turn``, ``role``, ``text`` rows: its faults and its repair.

    Rows are read by ``turn``, nulls first, equal ones by role and text. ``gaps`` counts the turn numbers missing
    between the first and the last. Of each row the first fault counts: ``blank`` (only white space), ``duplicate``
    (role and text as in an earlier row) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). ``illegal``
    counts neighbours whose roles may not follow each other.

    The repair keeps rows (K), gives them another role (R), deletes them (D; blank and duplicate ones
    always) and inserts empty turns (I) until an optional system turn and pairs of user and assistant turns are left,
    or nothing. ``cost`` is the least possible, ``audit`` the edits' initials and ``repaired`` the turns.

    Null roles and texts are empty ones. Rows with a null ``conv_id`` form a conversation; other columns are
    left out. A conversation is put together in one task, so memory grows with the longest one, as for a text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ending = F.rtrim("text", F.lit(EDGE_SPACE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(ending == "", "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated")
    )
    checked = (
        rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("fault", fault)
        .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("o"))
        .withColumn(
            "kind",
            F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")),
        )
    )
    # A repeated row sorts after the one it repeats: its kind is the last field, and "-" would come first.
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", (F.col("kind") == "-").alias("deleted"), "kind", "initial")))
    count = lambda name: F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    joined = lambda field: F.array_join(F.transform("turns", lambda t: t[field]), "")
    found = (
        checked.groupBy("conv_id")
        .agg(gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), turns.alias("turns"))
        .withColumn("illegal", (F.size("turns") - 1 - F.regexp_count(joined("initial"), F.lit("(?=su|ua|au)"))).cast("long"))
        .withColumn("script", F.arrow_udf(_scripts, SCRIPT)(joined("kind")))
    )
    own = lambda step, field: F.element_at("turns", step["row"] + 1)[field]
    repaired = F.transform(
        "script.turns",
        lambda step: F.struct(
            F.when(step["role"].isNull(), own(step, "role")).otherwise(step["role"]).alias("role"),
            F.when(step["row"].isNull(), "").otherwise(own(step, "text")).alias("text"),
        ),
    )
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "script.cost", "script.audit", repaired.alias("repaired")
    )
