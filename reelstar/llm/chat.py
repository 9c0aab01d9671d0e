"""Chat formatting: conversations to training text with a loss mask.

A declarative template says how a turn is written, which role may follow which
and whose text is learned.  A finite-state machine over the roles judges the
turn order; the output is a list of text segments, each with its loss flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, ordered and learned.

    Marks start with ``<|``; texts are escaped so that they never hold it.
    ``order`` maps a state and a role to the next state.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    first_state: str = "start"
    last_state: str = "answered"


CHATML = Template()
#: Stands for a line break inside a role, whose own text never holds ``<|`` once escaped.
_BREAK = "<|br|>"


def escaped(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, however many there are."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_chats(
    turns: DataFrame,
    template: Template = CHATML,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: ``n_turns``, ``valid``, ``segments`` and ``formatted``.

    ``segments`` holds (text, loss) in order and ``formatted`` is their texts
    joined.  ``valid`` says whether the roles follow the template's order; other
    conversations are formatted all the same.

    Null roles and texts count as empty.  Turns with equal numbers are ordered
    by role and text, null numbers first; repeated rows are repeated turns.
    Rows without a conversation id form one conversation.  Other columns are
    not carried.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    turn = F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"),
        escaped(F.coalesce(F.col(text_column), F.lit(""))).alias("text"),
    )
    chats = turns.groupBy(F.col(id_column)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    steps = F.create_map(*(F.lit(x) for (state, who), then in template.order.items() for x in (f"{state}\n{who}", then)))
    reached = F.aggregate(
        "turns", F.lit(template.first_state),
        lambda state, t: F.coalesce(F.try_element_at(steps, F.concat(state, F.lit("\n"), t.role)), F.lit("broken")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.replace(escaped(t.role), F.lit("\n"), F.lit(_BREAK)), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(t.text, t.role.isin(*template.learned)),
            segment(F.lit(template.turn_end + "\n"), F.lit(False)),
        )

    return chats.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        (reached == template.last_state).alias("valid"),
        F.flatten(F.transform("turns", written)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def parse_chat(formatted: Column, template: Template = CHATML) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    pieces = F.split(formatted, rf"\Q{template.turn_start}\E", -1)

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, template.turn_end, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(_BREAK), F.lit("\n"))).alias("role"),
            unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"),
        )

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")
