"""Chat templating: converts conversations into token ids with a loss mask.

Each role and text is encoded separately, with the template's special token ids inserted between them, so no token
spans a boundary and no text can produce a special token id. Control strings within the text are also escaped, which
keeps the rendered conversation unambiguous for any tool that re-tokenizes it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from billstrata.llm.batches import map_chunks
from billstrata.llm.bpe import BpeDecoder, BpeEncoder, Vocabulary
from billstrata.llm.columns import text_or_empty, expand_struct
from billstrata.operators.ordered import next_row, add_window_measures, sum_before

_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    The three markers are assigned the first ids after the vocabulary. In roles and texts, the markers and other
    templates' control strings (`foreign`) are escaped by adding a backslash after their first character. The loss
    mask covers the text of `learned_roles` turns, plus their `turn_end` marker if `learn_turn_end` is set.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    foreign: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.foreign)
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no opening character inside"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text. Unrelated backslashes are left unchanged."""
        return regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return regexp_replace(text, rf"{self._openers()}\\", "$1")

    def _openers(self) -> str:
        """Build a regex that captures the first character of a control string escaped zero or more times."""
        controls = (*self.markers, *self.foreign)
        alternatives = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in controls
        )
        # The single-character lookahead rejects most positions before any alternative is tried.
        return f"(?=[{''.join(re.escape(control[0]) for control in controls)}])({'|'.join(alternatives)})"


def format_chats(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to each conversation and tokenize it.

    Reads `conv_id`, `turn`, `role` and `text`, ignoring other columns. Returns `conv_id`, `part`, `is_last`,
    `token_ids` and `loss_mask`.

    Each conversation yields one row (part 0) unless it exceeds `part_bytes`. Longer ones are split into multiple rows
    at turn boundaries to bound task memory; a single turn is never split. Turns are ordered by `turn` (nulls last),
    then by role and text. Duplicate rows are kept as separate turns, a null role or text is treated as empty, and
    rows with a null `conv_id` form one conversation.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_size = (
        octet_length("role").cast("long") + octet_length("text") + _MARKERS_PER_TURN
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    offsets_df = add_window_measures(
        normalized_df,
        ["conv_id"],
        order_by,
        offset=sum_before(turn_size),
        following=next_row("turn"),
    )
    turn = struct(
        "offset",
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        col("role").isin(*template.learned_roles).alias("learned"),
    )
    grouped = offsets_df.groupBy(
        "conv_id", floor(col("offset") / part_bytes).alias("part")
    )
    parts_df = grouped.agg(
        F.max(isnull("following")).alias("is_last"), collect_list(turn).alias("turns")
    )

    broadcast = turns_df.sparkSession.sparkContext.broadcast(
        (vocabulary.sentencepiece_model(), vocabulary.pattern)
    )
    first_marker_id = len(vocabulary.tokens)

    def make_mapper():
        encode = BpeEncoder(*broadcast.value)
        return lambda chats: _encode_chats(
            chats, encode, first_marker_id, template.learn_turn_end
        )

    encoded = map_chunks(
        sort_array("turns"),
        make_mapper,
        "token_ids array<int>, loss_mask array<boolean>",
    )
    return expand_struct(parts_df, encoded).drop("turns")


def parse_chats(
    formatted_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the output of `format_chats` using only `token_ids` and `loss_mask`.

    Adds `formatted`, the decoded text, and `turns`, an array with each turn's unescaped `role`, `text` and
    `loss_text` (the part of the text included in the loss).
    """
    tokens = (*vocabulary.tokens, *(marker.encode() for marker in template.markers))
    broadcast = formatted_df.sparkSession.sparkContext.broadcast(tokens)
    first_marker_id = len(vocabulary.tokens)

    def make_mapper():
        decode = BpeDecoder(broadcast.value)
        return lambda chats: _decode_chats(chats, decode, first_marker_id)

    def unescape_turn(turn: Column) -> Column:
        return struct(
            *(
                template.unescape(turn[name]).alias(name)
                for name in ("role", "text", "loss_text")
            )
        )

    return_type = "formatted string, turns array<struct<role: string, text: string, loss_text: string>>"
    parsed_df = expand_struct(
        formatted_df,
        map_chunks(struct("token_ids", "loss_mask"), make_mapper, return_type),
    )
    return parsed_df.withColumn("turns", transform("turns", unescape_turn))


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Build a boolean mask of disjoint [start, end) ranges from the prefix sum of a difference array."""
    deltas = np.zeros(length + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _encode_chats(
    chats: pa.ListArray, encode: BpeEncoder, first_marker_id: int, learn_turn_end: bool
) -> pa.Array:
    turns = chats.flatten()
    role_ids = encode(turns.field("role"))
    text_ids = encode(turns.field("text"))
    role_lengths = role_ids.value_lengths().to_numpy()
    text_lengths = text_ids.value_lengths().to_numpy()
    offsets = _lengths_to_offsets(role_lengths + text_lengths + _MARKERS_PER_TURN)
    starts = offsets[:-1]
    role_ends = offsets[:-1] + 1 + role_lengths
    ends = offsets[1:] - 1
    length = offsets[-1]

    ids = np.empty(length, np.int32)
    ids[starts], ids[role_ends], ids[ends] = range(
        first_marker_id, first_marker_id + _MARKERS_PER_TURN
    )
    ids[_build_range_mask(starts + 1, role_ends, length)] = role_ids.values
    ids[_build_range_mask(role_ends + 1, ends, length)] = text_ids.values
    is_loss_turn = turns.field("learned").to_numpy(zero_copy_only=False)
    loss_mask = _build_range_mask(
        role_ends[is_loss_turn] + 1, ends[is_loss_turn] + learn_turn_end, length
    )

    chat_offsets = offsets[_lengths_to_offsets(chats.value_lengths().to_numpy())]
    columns = [
        pa.ListArray.from_arrays(chat_offsets, values) for values in (ids, loss_mask)
    ]
    return pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])


def _decode_chats(
    chats: pa.StructArray, decode: BpeDecoder, first_marker_id: int
) -> pa.Array:
    id_lists, mask_lists = chats.flatten()
    ids = id_lists.flatten().to_numpy()
    loss_mask = mask_lists.flatten().to_numpy(zero_copy_only=False)
    starts, role_ends, ends = (
        np.flatnonzero(ids == first_marker_id + i) for i in range(_MARKERS_PER_TURN)
    )

    def decode_selected(selected: np.ndarray) -> pa.Array:
        ids_by_turn = pa.ListArray.from_arrays(
            _lengths_to_offsets(selected)[np.append(starts, len(ids))], ids[selected]
        )
        return pc.cast(decode(ids_by_turn), pa.string())

    role_mask = _build_range_mask(starts + 1, role_ends, len(ids))
    text_mask = _build_range_mask(role_ends + 1, ends, len(ids))
    fields = [
        decode_selected(role_mask),
        decode_selected(text_mask),
        decode_selected(text_mask & loss_mask),
    ]
    turns = pa.StructArray.from_arrays(fields, ["role", "text", "loss_text"])
    chat_offsets = starts.searchsorted(
        _lengths_to_offsets(id_lists.value_lengths().to_numpy())
    ).astype(np.int32)
    columns = [
        pc.cast(decode(id_lists), pa.string()),
        pa.ListArray.from_arrays(chat_offsets, turns),
    ]
    return pa.StructArray.from_arrays(columns, ["formatted", "turns"])
