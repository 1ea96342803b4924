r"""Conversations as training text, written so that a parser gets the very same turns back.

A text reads: ``[INST]`` question ``[/INST]`` for a user, ``<s>`` answer ``</s>`` for an assistant, and
``[ROLE]`` name ``[SAYS]`` text ``[/INST]`` for anyone else. Each turn is written plainly and read again. Where that
gives another turn, because the text holds such a mark, marks in it get a backslash behind their bracket
(``[\INST]``); reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRACKET_MARKS, ANGLE_MARKS = r"(?:ROLE|SAYS|/?INST)\]", "/?s>"
ANY_MARK = rf"\[{BRACKET_MARKS}|<{ANGLE_MARKS}"
TURN_START = r"(?=\[(?:ROLE|INST)\]|<s>)"


def escape(text: Column) -> Column:
    """The text with one more backslash in everything that is a mark but for its backslashes."""
    return F.regexp_replace(text, rf"(\[(?=\\*{BRACKET_MARKS})|<(?=\\*{ANGLE_MARKS}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\[(?=\\+{BRACKET_MARKS})|<(?=\\+{ANGLE_MARKS}))\\", "$1")


def _write_turn(role: Column, text: Column) -> Column:
    return (
        F.when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
        .when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
        .otherwise(F.concat(F.lit("[ROLE]"), role, F.lit("[SAYS]"), text, F.lit("[/INST]")))
    )


def _read_turn(written: Column) -> Column:
    """Role and text of one written turn; null if it isn't one."""

    def inside(text: Column, start: str, end: str) -> Column:
        return F.substring(text, F.lit(len(start) + 1), F.length(text) - len(start + end))

    def turn(role: Column, text: Column) -> Column:
        plain = ~(role.rlike(ANY_MARK) | text.rlike(ANY_MARK))
        return F.when(plain, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    name = F.substring_index(written, "[SAYS]", 1)
    said = F.substring(written, F.length(name) + 1, F.length(written))
    is_prompt = written.endswith("[/INST]")
    return (
        F.when(written.startswith("<s>") & written.endswith("</s>"), turn(F.lit("assistant"), inside(written, "<s>", "</s>")))
        .when(written.startswith("[INST]") & is_prompt, turn(F.lit("user"), inside(written, "[INST]", "[/INST]")))
        .when(written.startswith("[ROLE]") & is_prompt, turn(inside(name, "[ROLE]", ""), inside(said, "[SAYS]", "[/INST]")))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text; a part that is no turn is null."""
    return F.when(formatted == "", F.array().cast("array<struct<role:string,text:string>>")).otherwise(
        F.transform(F.split(formatted, TURN_START), _read_turn)
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as the assistants said it."""
    part = lambda span: F.substring(formatted.cast("binary"), (span["start"] + 1).cast("int"), span["length"].cast("int")).cast("string")
    return F.array_join(F.transform(spans, lambda span: unescape(part(span))), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id``, ``turn``, ``role``, ``text`` rows: ``formatted`` and ``loss_spans``.

    A span (``start`` from 0, ``length``, in bytes of UTF-8) covers what an assistant says, without the marks
    around it. Rows are written by ``turn``, nulls first, equal ones by role and text, repeated ones each time. Null roles
    and texts are empty ones. Rows with a null ``conv_id`` form a conversation; other columns are left out.
    A conversation is put together in one task, so memory grows with the longest one, as for a text.
    """
    role, text = F.col("role"), F.col("text")
    source = F.struct("role", "text")
    plain, escaped = _write_turn(role, text), _write_turn(escape(role), escape(text))
    written = (
        F.when(_read_turn(plain).eqNullSafe(source), plain)
        .when(_read_turn(escaped).eqNullSafe(source), escaped)
        .otherwise(F.raise_error(F.lit("a turn can't be read back")))
    )
    length = F.octet_length("written").cast("long")
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(length).over(before), F.lit(0))
    turns = (
        rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv_id")
        .withColumn("written", written)
        .select("conv_id", start.alias("start"), "written", F.when(role == "assistant", length - 7).alias("answer"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "written", "answer"))).alias("turns"))
    )
    answers = F.filter("turns", lambda t: t["answer"].isNotNull())
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.transform(answers, lambda t: F.struct((t["start"] + 3).alias("start"), t["answer"].alias("length"))).alias("loss_spans"),
    )
