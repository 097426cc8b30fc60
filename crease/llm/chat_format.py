"""Turn chat records of many layouts into one training format.

Sources store conversations as message lists, as prompt and response fields or
as one turn per row. The nested field paths of a record tell its layout: their
hash selects the mapping that reads the record's turns. All of it is built-in
functions, so records never leave Spark's own execution.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = "struct<turn:long,role:string,text:string>"
_SHARED_NAMES = {"human": "user", "gpt": "assistant"}  # roles as shared chat logs call them


class MessageList(NamedTuple):
    """A layout with a list of messages at ``path``."""

    examples: tuple[str, ...]
    path: str
    role: str
    text: str
    parts: str | None = None  # a field within each element of a list-valued text

    def turns(self, record: Column) -> Column:
        text = f"array<struct<{self.parts}:string>>" if self.parts else "string"
        messages = F.try_variant_get(record, self.path, f"array<struct<{self.role}:string,{self.text}:{text}>>")

        def turn(message: Column, place: Column) -> Column:
            role, text = message[self.role], message[self.text]
            for name, usual in _SHARED_NAMES.items() if self.role == "from" else ():
                role = F.when(role == name, usual).otherwise(role)
            if self.parts:
                text = F.array_join(F.transform(text, lambda part: part[self.parts]), "")
            return F.struct(place.cast("long").alias("turn"), role.alias("role"), text.alias("text"))

        return F.transform(messages, turn)


class Fields(NamedTuple):
    """A layout with a field, or several joined by an empty line, for each turn.

    A system turn without text is left out.
    """

    examples: tuple[str, ...]
    fields: tuple[tuple[str, tuple[str, ...]], ...]

    def turns(self, record: Column) -> Column:
        turns = []
        for place, (role, paths) in enumerate(self.fields):
            parts = [F.nullif(F.try_variant_get(record, path, "string"), F.lit("")) for path in paths]
            text = F.concat_ws("\n\n", *parts)
            turns.append(F.struct(F.lit(place).cast("long").alias("turn"), F.lit(role).alias("role"), text.alias("text")))
        return F.filter(F.array(*turns), lambda turn: (turn["role"] != "system") | (turn["text"] != ""))


class OneTurn(NamedTuple):
    """A layout with one numbered turn a record."""

    examples: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        return F.array(F.try_variant_get(record, "$", _TURN))


_ASKED = ("user", ("$.instruction", "$.input"))

# Each layout with records that show its field paths; values do not matter.
LAYOUTS = (
    OneTurn(('{"turn": 0, "role": "", "text": ""}',)),
    MessageList(('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'), "$.messages", "role", "content"),
    MessageList(('{"messages": [{"role": "", "content": [{"type": "", "text": ""}]}]}',), "$.messages", "role", "content", "text"),
    MessageList(('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'), "$.conversations", "from", "value"),
    Fields(('{"prompt": "", "response": ""}',), (("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Fields(('{"prompt": "", "completion": ""}',), (("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Fields(
        ('{"instruction": "", "output": ""}', '{"instruction": "", "input": "", "output": ""}'),
        (_ASKED, ("assistant", ("$.output",))),
    ),
    Fields(
        ('{"system": "", "instruction": "", "output": ""}', '{"system": "", "instruction": "", "input": "", "output": ""}'),
        (("system", ("$.system",)), _ASKED, ("assistant", ("$.output",))),
    ),
)


def schema_fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a VARIANT, whatever its values and their order."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z_]+(\(\d+,\d+\))?", "")
    return F.xxhash64(paths)


def canonical_turns(record: Column) -> Column:
    """The turns of a VARIANT as ``array<struct<turn, role, text>>``, NULL for an unknown layout."""
    turns = F.lit(None).cast(f"array<{_TURN}>")
    fingerprint = schema_fingerprint(record)
    for layout in reversed(LAYOUTS):
        known = [schema_fingerprint(F.parse_json(F.lit(example))) for example in layout.examples]
        turns = F.when(fingerprint.isin(*known), layout.turns(record)).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    r"""``text`` without any ``<|``: a backslash is put in between, also before others."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Take back ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame) -> DataFrame:
    """Format the conversations of ``records`` (``conv_id``, ``record`` as VARIANT).

    Records with one id form a conversation, their turns in the order of their
    numbers, equal ones by role and text. Returns ``conv_id``; ``segments``, the
    pieces of the formatted text with ``trained`` where the loss counts, which is
    in the assistant's texts; and ``unknown``, how many records had no known
    layout and gave no turns. NULL roles and texts are empty; repeated records
    give repeated turns; NULL ids form one conversation; other columns are
    ignored. A conversation is one text, so it has to fit into a task's memory.
    """
    turns = records.select("conv_id", canonical_turns(F.col("record")).alias("turns"))
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"),
        F.count_if(F.col("turns").isNull()).alias("unknown"),
    )

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def formatted(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.array(
            segment(F.concat(F.lit(START), escaped(role), F.lit(MIDDLE)), F.lit(False)),
            segment(escaped(text), role == TRAINED_ROLE),
            segment(F.lit(END), F.lit(False)),
        )

    return whole.select("conv_id", F.flatten(F.transform("turns", formatted)).alias("segments"), "unknown")


def formatted_text(segments: str | Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|im_sep\|>")
        role = F.substr(parts[0], F.lit(len(START) + 1))
        return F.struct(unescaped(role).alias("role"), unescaped(parts[1]).alias("text"))

    pieces = F.split(text, r"<\|im_end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def chat_summary(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted ``chats`` say, read back from them."""
    text = chats.select("conv_id", "segments", formatted_text("segments").alias("text"))
    trained = F.filter("segments", lambda segment: segment["trained"])
    read = text.select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        F.array_join(F.transform(trained, lambda segment: unescaped(segment["text"])), "").alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
