"""Conversations as training text: roles checked for order, turns marked, and the text to learn from flagged.

The template is data: how turns open and close, who may follow whom, and whose
text is learned.  Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    before_role: str = "### "
    after_role: str = ": "
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    # Role before, roles that may follow; "" is the start and the end.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "")})


# Characters that the template's marks begin with, and what stands for them inside texts and roles.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row a conversation: conv_id, formatted, segments and in_order.

    turns needs conv_id, turn, role and text.  segments are the pieces of
    `formatted`, in order, as (start, length, learned) in characters.  in_order tells
    whether the roles follow the template's order to a proper end; conversations
    that don't are formatted all the same.  Turns of equal number go by role and
    text, those without a number last; rows that repeat a turn are turns of their own.  A null text or
    role is empty.
    """
    text, role = escaped(F.coalesce("text", F.lit(""))), escaped(F.coalesce("role", F.lit("")))
    rows = turns.select(
        "conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy(
            F.col("turn").asc_nulls_last(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))).alias("n"),
        F.coalesce("role", F.lit("")).alias("role"), F.concat(F.lit(template.before_role), role, F.lit(template.after_role)).alias("open"),
        text.alias("body"))
    whole = F.length("open") + F.length("body") + len(template.close)
    end = F.sum(whole).over(Window.partitionBy("conv_id").orderBy("n"))
    start = F.col("end") - whole
    learned = F.col("role").isin(*template.learned)
    rows = rows.withColumn("end", end).select("conv_id", F.struct(
        "n", "role", F.concat("open", "body", F.lit(template.close)).alias("text"), F.array(
            F.struct(start.alias("start"), F.length("open").alias("length"), F.lit(False).alias("learned")),
            F.struct((start + F.length("open")).alias("start"), F.length("body").alias("length"), learned.alias("learned")),
            F.struct((F.col("end") - len(template.close)).alias("start"), F.lit(len(template.close)).alias("length"),
                     F.lit(False).alias("learned"))).alias("segments")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    allowed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, follow in template.order.items() for b in follow])
    roles = F.concat(F.array(F.lit("")), F.col("t.role"), F.array(F.lit("")))
    steps = F.transform(F.sequence(F.lit(0), F.size("t")), lambda i: F.struct(F.get(roles, i).alias("a"), F.get(roles, i + 1).alias("b")))
    return whole.select("conv_id", F.array_join("t.text", "").alias("formatted"), F.flatten("t.segments").alias("segments"),
                        F.forall(steps, lambda s: F.array_contains(allowed, s)).alias("in_order"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation again, as (role, text)."""
    parts = F.split(formatted, r"\Q" + template.close + r"\E", -1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(template.before_role) + 1))
        at = F.locate(template.after_role, body)
        return F.struct(unescaped(F.substr(body, F.lit(1), at - 1)).alias("role"),
                        unescaped(F.substr(body, at + len(template.after_role))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted conversations hold, read back from them: one row of counts and digests each."""
    made = format_conversations(turns, template)
    learned = F.filter("segments", lambda s: s["learned"])
    taught = F.array_join(F.transform(learned, lambda s: unescaped(F.substr("formatted", s["start"].cast("int") + 1, s["length"]))), "")
    read = made.select("conv_id", "formatted", "in_order", read_turns(F.col("formatted"), template).alias("turns"), taught.alias("taught"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("taught").cast("long").alias("loss_chars"), F.sha2(F.col("taught").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
