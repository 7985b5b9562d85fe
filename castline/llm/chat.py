"""Convert chat logs to training text: replay each message's events, then render the result with a loss mask.

Only built-in DataFrame functions are used. Conversations are split into parts of consecutive turns, so very large ones
are distributed across tasks, and all steps share a single shuffle on conversation and part.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from castline.llm.tasks import sanitize_text

# These events overwrite the message text, whereas a `delta` appends to it.
_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_ESCAPE = "\\"
_PART_KEYS = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening + role + separator + text + closing`. `reserved` lists extra control strings to escape.

    Roles and texts are escaped by doubling backslashes and inserting one after a control string's first character.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or _ESCAPE in c for c in self.controls
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        for control in (_ESCAPE, *self.controls):
            text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = split_part(turn, lit(self.separator), lit(2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_loss_text(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Return the text covered by `loss_spans`, concatenated and unescaped."""
        segments = transform(
            loss_spans,
            lambda span: substring(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(array_join(segments, ""))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to an event log with one message per row."""
    return turns.select(
        "conv_id",
        "turn",
        # Only distinguishes duplicate rows. Ordering and partitioning do not depend on it, so task retries are safe.
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    loss_on_closing: bool = False,
    turns_per_part: int = 512,
) -> DataFrame:
    """Reconstruct and render conversations from an event log; see `replay_events` and `render_messages`.

    `is_whole` flags parts known to contain their entire conversation. Computing it shuffles only keys.
    """
    parts = render_messages(
        replay_events(events, turns_per_part), template, loss_roles, loss_on_closing
    )
    part_key = struct(_part_index(turns_per_part))
    first_parts = events.groupBy("conv_id").agg(
        F.min(part_key)["part"].alias("part"),
        (F.min(part_key) == F.max(part_key)).alias("is_whole"),
    )
    return parts.join(
        first_parts.hint("shuffle_hash"), list(_PART_KEYS), "left"
    ).fillna({"is_whole": False})


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Replay an event log and return each message's final state: `conv_id`, `part`, `turn`, `role` and `text`.

    Messages are keyed by `conv_id`, `turn` and `message_id`, and events are applied in `seq` order. An event's `kind`
    is `message`, `edit` or `regenerate` (overwrite with the event's `text`), `delta` (append it), or `delete`.
    The latest non-null role is used. `part` is `turn` divided by `turns_per_part`, rounded down.

    Events are deduplicated, and unknown kinds are ignored. A null text or role becomes empty, a null `seq` sorts
    first, and null keys are grouped like any other value. On `seq` ties, the non-delta event with the greatest kind
    and text takes precedence, and deltas are appended to it in text order. Extra columns are ignored.
    """
    seq = col("seq")
    kind = col("kind")
    text = col("text")
    log = events.filter(kind.isin("delta", *_RESET_EVENT_TYPES)).select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "message_id",
        coalesce(seq.cast("long"), lit(-(2**63))).alias("seq"),
        "kind",
        "role",
        sanitize_text(text).alias("text"),
    )
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    last_reset_seq = F.max(when(kind != "delta", seq)).over(
        Window.partitionBy(*message_keys)
    )
    # Exclude overwritten text before collecting, so a group never holds more than its final message.
    log = log.repartition(*_PART_KEYS).withColumn(
        "is_live", coalesce(seq >= last_reset_seq, lit(True))
    )
    messages = log.groupBy(*message_keys).agg(
        F.max(when(kind != "delta", struct(seq, kind, text))).alias("restart"),
        sort_array(
            collect_set(when((kind == "delta") & col("is_live"), struct(seq, text)))
        ).alias("deltas"),
        F.max(when(isnotnull("role"), struct(seq, "role")))["role"].alias("role"),
    )
    return messages.filter(~col("restart.kind").eqNullSafe("delete")).select(
        *_PART_KEYS,
        "turn",
        sanitize_text("role").alias("role"),
        concat_ws("", "restart.text", "deltas.text").alias("text"),
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
    loss_on_closing: bool = False,
) -> DataFrame:
    """Render one row per `conv_id` and `part`, with `formatted` text and `loss_spans` for messages from `loss_roles`.

    Spans have a zero-based `start` and a `length`, in code points of `formatted`. Parts concatenate to a conversation.
    Null turns come last, in a null part; messages with the same turn are ordered by role and text.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.select(
        *_PART_KEYS, "turn", "role", "text", header.alias("head")
    ).withColumn("tail", concat(template.escape(col("text")), lit(template.closing)))
    window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn("n_tail", char_length("tail"))
    with_offsets = with_offsets.withColumn(
        "end", F.sum(char_length("head") + col("n_tail")).over(window).cast("int")
    )

    n_excluded = 0 if loss_on_closing else len(template.closing)
    span = struct(
        (col("end") - col("n_tail")).alias("start"),
        (col("n_tail") - n_excluded).alias("length"),
    )
    rendered = sort_array(
        collect_list(struct("end", concat("head", "tail").alias("turn")))
    )["turn"]
    return with_offsets.groupBy(*_PART_KEYS).agg(
        array_join(rendered, "").alias("formatted"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
    )


def compute_round_trip_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the output of `format_chats` for round-trip validation against the source.

    Returns for each `conv_id`: `n_turns`; `turns_sha256` of role, newline, text, newline for each turn; `loss_chars`
    and `loss_sha256` of the unescaped text in the loss spans; and `formatted_chars`. Parts are parsed, and single-part
    conversations hashed, before aggregation. SHA-256 digests cannot be merged, so the rest must be concatenated first:
    unlike formatting, this check requires each conversation to fit in a single string.
    """

    def compute_digests(transcript: Column, loss_text: Column) -> Column:
        return struct(
            sha2(transcript, 256).alias("turns_sha256"),
            char_length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = template.read_loss_text("formatted", "loss_spans")
    parsed = parts.withColumn("turns", template.read_turns("formatted"))
    parsed = parsed.withColumns(
        {"transcript": array_join(lines, ""), "loss": loss_text}
    ).select(
        "conv_id",
        size("turns").alias("n_turns"),
        char_length("formatted").alias("n_chars"),
        when(col("is_whole"), compute_digests(col("transcript"), col("loss"))).alias(
            "digests"
        ),
        when(
            ~col("is_whole"), struct(isnull("part"), "part", "transcript", "loss")
        ).alias("texts"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        F.max("digests").alias("digests"),
        sort_array(collect_list("texts")).alias("parts"),
    )
    multipart_digests = compute_digests(
        array_join("parts.transcript", ""), array_join("parts.loss", "")
    )
    with_digests = conversations.withColumn(
        "digests", coalesce("digests", multipart_digests)
    )
    return with_digests.select("conv_id", "n_turns", "digests.*", "formatted_chars")


def _part_index(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part).alias("part")
