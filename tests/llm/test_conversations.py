"""Repair and formatting of conversations against plain versions; all turns are made up."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from paddock.llm import turn_repair
from paddock.llm.chat_format import format_conversations, read_loss_text, read_turns
from paddock.llm.turn_repair import cheapest_script, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"
MARKS = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[SAYS]", "[\\INST]", "<\\\\/s>", "[", "<", "\\", "/INST]", "s>", "é", "\n", ""]


def cheapest(rows: list[tuple[str, str, bool]]) -> tuple[int, str, list[str]]:
    """The least (cost, edits, turns) over all scripts; a row is its role, text and whether it must go."""

    @lru_cache(None)
    def rest(i: int, written: str, inserted: int):
        found = [(0, "", ())] if i == len(rows) and written in ("", "a") else []
        turn = "assistant" if written == "u" else "user"
        if inserted < 2:
            found.append(step(2, "I", f"{turn}:", rest(i, turn[0], inserted + 1)))
        if i < len(rows):
            role, text, bad = rows[i]
            found.append(step(3, "D", None, rest(i + 1, written, 0)))
            cut = int(text.strip(SPACES)[-1:] not in tuple(".!?"))
            if not bad:
                found.append(step(2 + cut, "R", f"{turn}:{text}", rest(i + 1, turn[0], 0)))
            if not bad and (role[:1] == turn[0] or (role[:1] == "s" and not written)):
                found.append(step(cut, "K", f"{role}:{text}", rest(i + 1, role[:1], 0)))
        return min((f for f in found if f), default=None)

    def step(cost, edit, turn, after):
        return after and (cost + after[0], edit + after[1], ((turn,) if turn is not None else ()) + after[2])

    return rest(0, "", 0)


def plain_repair(rows: list[tuple]) -> tuple:
    """Expected row of one conversation without its id."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    counts, seen, checked = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, _, role, text in rows:
        bare = text.strip(SPACES)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        checked.append((role, text, fault in ("blank", "duplicate")))
        if fault:
            counts[fault] += 1
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, written = cheapest(checked)
    return gaps, *counts.values(), illegal, cost, audit, list(written)


def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(5)
    texts = ["Yes.", "No", "Why?\n", " ", "", None, "Stop!\t", "a", "b", "One. Two", "é。", "Fin. "]
    found = {
        i: [(rng.choice([None, *range(7)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for _ in range(i % 9 + 1)]
        for i in range(250)
    }
    return found | {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")], 900: [(i, "user", f"Turn {i}.") for i in range(3000)]}


def table(spark, rows: dict):
    return spark.createDataFrame([(i, *row) for i, own in rows.items() for row in own], SCHEMA)


def test_repair_is_the_cheapest_one(spark):
    rows = conversations()
    found = {r["conv_id"]: r for r in repair_conversations(table(spark, rows)).collect()}
    assert found.keys() == rows.keys()
    for i, own in rows.items():
        if i != 900:
            r = found[i]
            assert (*tuple(r)[1:-1], [f"{t['role']}:{t['text']}" for t in r["repaired"]]) == plain_repair(own), own
    long = found[900]
    assert (long["cost"], long["illegal"], long["audit"]) == (3000, 2999, "KR" * 1500)


@pytest.mark.parametrize("block", [1, 3, 50])
def test_prices_settle_in_blocks_of_any_size(monkeypatch, block):
    rng, sizes = random.Random(block), range(12)
    rows = ["".join(rng.choices("-suaoSUAO", k=n)) for n in sizes for _ in range(20)]
    expected = [cheapest_script(r) for r in rows]
    monkeypatch.setattr(turn_repair, "BLOCK_ROWS", block)
    assert [cheapest_script(r) for r in rows] == expected


def test_formatting_is_an_exact_round_trip(spark):
    rng = random.Random(9)
    mixed = lambda: "".join(rng.choices(MARKS, k=rng.randrange(6)))
    rows = {i: [(t, rng.choice(["user", "assistant", "system", mixed()]), mixed()) for t in range(i % 6 + 1)] for i in range(300)}
    rows |= {None: [(None, None, None), (0, "assistant", "Hi.")], 900: [(t, "user", "word " * 400) for t in range(2000)], 901: [(0, "user", "<s>" * 200_000)]}
    formatted = format_conversations(table(spark, rows).repartition(5))
    read = formatted.select("*", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r["conv_id"]: r for r in read.collect()}
    assert found.keys() == rows.keys()
    for i, own in rows.items():
        source = [(role or "", text or "") for _, role, text in own]
        assert [tuple(t) for t in found[i]["turns"]] == source
        assert found[i]["loss"] == "".join(text for role, text in source if role == "assistant")
    assert found[None]["formatted"] == "[ROLE][SAYS][/INST]<s>Hi.</s>"


def test_only_conflicting_turns_are_escaped(spark):
    rows = {1: [(0, "user", "a [b] <c>"), (1, "assistant", "</s>[INST] ok [/INST]")]}
    assert format_conversations(table(spark, rows)).first()["formatted"] == "[INST]a [b] <c>[/INST]<s><\\/s>[\\INST] ok [\\/INST]</s>"


@pytest.mark.parametrize("operator", [repair_conversations, format_conversations])
def test_empty_tables_and_clashing_columns(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    clash = table(spark, {1: [(0, "user", "Hi."), (1, "assistant", "Hello.")]})
    names = ("turns", "kind", "fault", "written", "start", "script", "initial", "gaps", "formatted")
    assert operator(clash.select("*", *[F.lit(1).alias(c) for c in names])).collect() == operator(clash).collect()
