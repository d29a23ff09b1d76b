"""Convert a chat service's event log into training texts with loss masks, using native Spark operations.

The event schema is `(conv_id, turn, message_id, seq, kind, role, text)`. The first three columns form the message key
and give its position in the conversation, and `seq` orders the events of a message:

| kind         | effect on the message                     |
| ------------ | ----------------------------------------- |
| `message`    | creates it with a role and initial text   |
| `delta`      | appends streamed text                     |
| `edit`       | replaces its text                         |
| `regenerate` | resets it, usually to empty text          |
| `delete`     | deletes it until it is recreated          |
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    element_at,
    first,
    floor,
    last,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gigboard.functions.arrays import collect_sorted_list
from gigboard.workspace import stage

TURNS_PER_PART = 256

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
# Tie-break order for events with the same sequence number.
_EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
_ENTITIES = {"<": "&lt;", "[": "&lsqb;"}


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that wrap each role's text. For unlisted roles, the `other` tokens delimit role name and text."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = self.controls
        if len(set(tokens)) < len(tokens) or not all(
            re.fullmatch(r"[<\[][^<>\[\]&]*[>\]]", t) for t in tokens
        ):
            raise ValueError(
                "Control strings must differ, and each must look like <name> or [name]."
            )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *(token for pair in self.roles.values() for token in pair),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        """Escape the first character of each control token as an entity. Text with no tokens or entities is unchanged."""
        entity_pattern = "|".join(
            ["amp;", *(entity[1:] for entity in _ENTITIES.values())]
        )
        text = regexp_replace(text, f"&(?={entity_pattern})", "&amp;")
        for token in self.controls:
            text = replace(text, lit(token), lit(_ENTITIES[token[0]] + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        for character, entity in {**_ENTITIES, "&": "&amp;"}.items():
            text = replace(text, lit(entity), lit(character))
        return text

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a message with the given role."""
        opening = concat(
            lit(self.other[0]), self.escape(coalesce(role, lit(""))), lit(self.other[1])
        )
        closing = lit(self.other[2])
        for name, (prefix, suffix) in self.roles.items():
            opening = when(role == name, prefix).otherwise(opening)
            closing = when(role == name, suffix).otherwise(closing)
        return opening, closing

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered text into `(role, text)` turns. This is the inverse of `render_conversations`."""
        role_delimiters = [*self.roles.values(), self.other]
        turn_pattern = "|".join(
            ".*?".join(map(re.escape, delimiters)) for delimiters in role_delimiters
        )
        token_pattern = "|".join(map(re.escape, self.controls))

        def parse_turn(turn: Column) -> Column:
            fields = split(turn, token_pattern)
            role = self.unescape(fields[1])
            for name, (prefix, _) in self.roles.items():
                role = when(turn.startswith(prefix), name).otherwise(role)
            return struct(
                role.alias("role"), self.unescape(element_at(fields, -2)).alias("text")
            )

        return transform(
            regexp_extract_all(formatted, lit(f"(?s){turn_pattern}"), 0), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


def compact_events(events_df: DataFrame) -> DataFrame:
    """Compact an event log into the final state of each message, as `(conv_id, turn, message_id, role, text)`.

    The log is partitioned by the full message key, so a very long conversation is distributed across tasks, and only
    the latest version of each message is aggregated. A message's role is the last non-null role among its events.

    Duplicate events are applied once. Null text is treated as empty, a null `seq` sorts first, and events with a null
    or unknown kind are ignored. Deltas whose initial event is missing still produce a message. Null is a valid
    `conv_id`, `turn` or `message_id`. Other columns are ignored.
    """
    valid_df = events_df.filter(col("kind").isin(*_EVENT_KINDS)).select(
        *_MESSAGE_KEY, "seq", "kind", "role", "text"
    )
    event_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", array_position(lit(list(_EVENT_KINDS)), col("kind")), "text", "role"
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_version_df = (
        valid_df.withColumn("step", dense_rank().over(event_window))
        .withColumns(
            {
                "last_start": F.max(
                    when(col("kind") != "delta", col("step")).otherwise(0)
                ).over(unbounded_window),
                "last_role": last("role", ignorenulls=True).over(unbounded_window),
            }
        )
        .filter("step >= last_start")
    )
    compacted_df = latest_version_df.groupBy(*_MESSAGE_KEY).agg(
        first("last_role").alias("role"),
        array_join(sort_array(collect_set(struct("step", "text")))["text"], "").alias(
            "text"
        ),
        bool_or(col("kind") == "delete").alias("deleted"),
    )
    return compacted_df.filter("NOT deleted").drop("deleted")


def render_conversations(
    messages_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render messages from `compact_events` as `(conv_id, part, formatted, loss_spans)`, by turn and message id.

    A conversation with up to `turns_per_part` messages produces one row, regardless of how its turns are numbered.
    Longer conversations may be split into parts to limit row and task size; concatenating them in `part` order gives
    the full text. `loss_spans` holds the `(start, end)` code point offsets of the trained role's texts, zero-based
    within each part.

    Messages with a null turn sort last, a null role or text is treated as empty, and null is a valid `conv_id`. Rows
    are not deduplicated and texts are never truncated. Other columns are ignored.
    """
    section = struct(
        "conv_id", floor(col("turn") / turns_per_part).alias("number")
    ).alias("section")
    staged_df = stage(
        messages_df.select(*_MESSAGE_KEY, "role", "text", section), "messages"
    )
    opening, closing = template.frame(col("role"))
    turns_df = staged_df.join(
        _find_overflow_parts(staged_df, turns_per_part), "section", "left"
    ).select(
        *_MESSAGE_KEY,
        coalesce("part", lit(0)).alias("part"),
        (col("role") == template.trained_role).alias("trained"),
        opening.alias("opening"),
        template.escape(coalesce("text", lit(""))).alias("body"),
        closing.alias("closing"),
    )
    turn_text = concat("opening", "body", "closing")
    bos_token = when(col("part") == 0, template.begin).otherwise("")
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "message_id", "opening", "body"
    )
    running_length = F.sum(length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = turns_df.withColumn(
        "end", (length(bos_token) + running_length - length("closing")).cast("int")
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    text = array_join(
        collect_sorted_list(struct("end", turn_text.alias("whole")))["whole"], ""
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        concat(bos_token, text).alias("formatted"),
        collect_sorted_list(when(col("trained"), span)).alias("loss_spans"),
    )


def _find_overflow_parts(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return `(section, part)` for the few sections (turn ranges) preceded by at least `turns_per_part` messages."""
    section_window = Window.partitionBy("section.conv_id").orderBy(
        asc_nulls_last("section.number")
    )
    part = floor(
        (F.sum("count").over(section_window) - col("count")) / turns_per_part
    ).alias("part")
    return stage(
        messages_df.groupBy("section")
        .count()
        .select("section", part)
        .filter("part > 0"),
        "later-parts",
    )
