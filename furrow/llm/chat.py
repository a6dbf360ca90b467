"""Format conversations as training text with a loss mask.

A template defines a finite-state machine whose state is the previous turn's role, or `START_STATE`. Each turn is
validated against the allowed transitions, and emits text segments that each carry a loss flag.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    replace,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

START_STATE = None

# Turns are sorted in chunks of 2**8 turn numbers (the `stretch` column), so no task has to sort a whole conversation.
_CHUNK_BITS = 8
_MAX_TURN = 2**63 - 1
_ENTITY_CHARACTERS = "&#0123456789;"


@dataclass(frozen=True)
class Role:
    """The states a role may follow, whether its text counts toward the loss, and whether it may end a conversation."""

    after: tuple[str | None, ...]
    loss: bool = False
    final: bool = False


ROLES = {
    "system": Role(after=(START_STATE,)),
    "user": Role(after=(START_STATE, "system", "assistant")),
    "assistant": Role(after=("user", "tool"), loss=True, final=True),
    "tool": Role(after=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: `begin`, then `turn_open` role `role_close` text `turn_close` for each turn, then `end`.

    These markers and the `reserved` strings are special tokens. Inside a role or text, their first character is
    escaped as a numeric HTML entity, such as `&#60;/s>`, so that content cannot inject a turn. With `loss_on_close`,
    the loss also covers the closing markers of turns whose text counts toward the loss.
    """

    roles: Mapping[str, Role] = field(default_factory=ROLES.copy)
    begin: str = "<s>"
    turn_open: str = "<|im_start|>"
    role_close: str = "<|im_sep|>"
    turn_close: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    loss_on_close: bool = False

    def __post_init__(self):
        markers = [self.turn_open, self.role_close, self.turn_close]
        if not all(markers) or len({*markers} - {self.begin, self.end}) < len(markers):
            raise ValueError(
                "The three markers of a turn must be distinct and not empty."
            )
        tokens = self._controls()
        inner_chars = set(_ENTITY_CHARACTERS).union(*(token[1:] for token in tokens))
        has_prefix_conflict = any(
            token != other and other.startswith(token)
            for token in tokens
            for other in tokens
        )
        if has_prefix_conflict or any(token[0] in inner_chars for token in tokens):
            raise ValueError(
                "No control string may begin another, or begin with a character found inside one."
            )

    def escape(self, text: Column) -> Column:
        for token in ("&#", *self._controls()):
            text = replace(text, lit(token), lit(_to_html_entity(token[0]) + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        for character in (*sorted({token[0] for token in self._controls()}), "&"):
            text = replace(text, lit(_to_html_entity(character)), lit(character))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        allowed = lit(False)
        for name, rule in self.roles.items():
            for previous_state in rule.after:
                allowed |= (role == name) & state.eqNullSafe(previous_state)
        return allowed

    def segments(
        self, role: Column, text: Column, is_first: Column, is_last: Column
    ) -> Column:
        """Return the header, text and closing segments of a turn, each with its loss flag."""
        has_loss = role.isin([name for name, rule in self.roles.items() if rule.loss])
        prefix = when(is_first, self.begin + self.turn_open).otherwise(self.turn_open)
        suffix = when(is_last, self.turn_close + self.end).otherwise(self.turn_close)
        segments = [
            (concat(prefix, self.escape(role), lit(self.role_close)), lit(False)),
            (self.escape(text), has_loss),
            (suffix, has_loss & lit(self.loss_on_close)),
        ]
        return array(
            *(
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with `role` and `text` fields."""

        def parse_turn(raw_turn: Column) -> Column:
            content = substring_index(raw_turn, self.turn_close, 1)
            role, text = (
                self.unescape(substring_index(content, self.role_close, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        raw_turns = split(formatted, re.escape(self.turn_open))
        return transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)

    def _controls(self) -> list[str]:
        tokens = {
            self.begin,
            self.turn_open,
            self.role_close,
            self.turn_close,
            self.end,
            *self.reserved,
        }
        return sorted(tokens - {""})


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run the state machine over rows of `conv_id`, `turn`, `role` and `text`, without collecting conversations.

    Each output row has `conv_id`, a 0-based `position`, `role`, an `in_order` flag and `segments` of `text` and
    `loss`. A turn that is out of order or has an unknown role is still emitted, and its role becomes the next
    state. A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null `conv_id` are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    chunked_df = _assign_chunks(turns_df)
    return _run_state_machine(
        chunked_df, _get_chunk_entry_states(chunked_df), template
    ).drop("stretch")


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like `format_turns`, but return one row per conversation: `conv_id`, `segments` and the concatenated `text`.

    `valid` is true if all turns are in order; otherwise `first_bad_turn` is the position of the first invalid turn.
    `complete` is true if the last state is final. Use `format_turns` for conversations too long for one row.

    Each chunk is concatenated in the partition where it was sorted, so text is shuffled once. Only the
    concatenated chunks of multi-chunk conversations are shuffled again.
    """
    chunked_df = _assign_chunks(turns_df)
    entry_states_df = _get_chunk_entry_states(chunked_df)
    is_single_chunk = expr("earlier = 0 AND closes")

    def format_chunks(condition: Column) -> DataFrame:
        segments_df = _run_state_machine(
            chunked_df, entry_states_df.filter(condition), template
        )
        flagged_df = segments_df.withColumn(
            "first_bad_turn", when(~col("in_order"), col("position"))
        )
        return _concatenate_parts(flagged_df, "conv_id", "stretch").drop("stretch")

    conversations_df = format_chunks(is_single_chunk).unionByName(
        _concatenate_parts(format_chunks(~is_single_chunk), "conv_id")
    )
    return conversations_df.select(
        "conv_id",
        "segments",
        col("first_bad_turn").isNull().alias("valid"),
        "first_bad_turn",
        col("role")
        .isin([name for name, rule in template.roles.items() if rule.final])
        .alias("complete"),
        array_join("segments.text", "").alias("text"),
    )


def _assign_chunks(turns_df: DataFrame) -> DataFrame:
    cleaned_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    return cleaned_df.withColumn("stretch", shiftright("turn", _CHUNK_BITS))


def _get_chunk_entry_states(chunked_df: DataFrame) -> DataFrame:
    """Return each chunk's `entry_state`, number of preceding turns (`earlier`) and last-chunk flag (`closes`)."""
    chunk_stats_df = chunked_df.groupBy("conv_id", "stretch").agg(
        count("*").alias("size"),
        F.max(struct("turn", "role"))["role"].alias("exit_state"),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("stretch")
    return chunk_stats_df.withColumns(
        {
            "entry_state": lag("exit_state").over(conversation_window),
            "earlier": F.sum("size").over(conversation_window) - col("size"),
            "closes": lead("size").over(conversation_window).isNull(),
        }
    )


def _run_state_machine(
    chunked_df: DataFrame, entry_states_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    window = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    transitions_df = chunked_df.join(
        entry_states_df, ["conv_id", "stretch"]
    ).withColumns(
        {
            "state": coalesce(lag("role").over(window), "entry_state"),
            "step": row_number().over(window),
        }
    )
    state = col("state")
    role = col("role")
    is_last = expr("closes AND step = size")
    return transitions_df.select(
        "conv_id",
        "stretch",
        expr("earlier + step - 1").alias("position"),
        role,
        template.allows(state, role).alias("in_order"),
        template.segments(role, col("text"), state.isNull(), is_last).alias("segments"),
    )


def _concatenate_parts(parts_df: DataFrame, *key_cols: str) -> DataFrame:
    """Concatenate each group's segments in order into one row, keeping the first `position` and the last `role`."""
    return parts_df.groupBy(*key_cols).agg(
        F.min("position").alias("position"),
        max_by("role", "position").alias("role"),
        F.min("first_bad_turn").alias("first_bad_turn"),
        flatten(
            sort_array(collect_list(struct("position", "segments")))["segments"]
        ).alias("segments"),
    )


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"
