"""Format conversations as training texts with a loss mask by copying bytes between Arrow buffers.

Each turn has five segments: header start, role, header end, content and turn end. Their lengths determine every
byte offset, so each segment type is scattered into a shared output buffer in one vectorized write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillmart.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from tillmart.llm.tasks import distribute_library, slice_bounds, iter_complete_groups

TURNS_PER_PART = 4096
FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a chat turn. Control strings inside roles and content are escaped by inserting a backslash."""

    header_start: str = "<|"
    header_end: str = "|>\n"
    turn_end: str = "</s>\n"
    other_controls: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(f"{control!r} cannot be escaped unambiguously")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.header_start.strip(),
            self.header_end.strip(),
            self.turn_end.strip(),
            *self.other_controls,
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the exact original ``(role, content)`` pairs."""
        turns = (
            turn.removeprefix(self.header_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.header_end, 1))) for turn in turns
        ]


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains each ``turn``."""
    return expr(f"CAST(turn AS BIGINT) DIV {int(turns_per_part)}")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation and ``part`` (``turn`` divided by ``turns_per_part``). A typical conversation
    fits in one row, while a very long one is split across tasks; concatenate its parts in order for the full text.
    The loss mask covers the content of ``learned_role`` turns, as code point ranges ``[loss_starts, loss_ends)``.

    A null role or text is treated as empty. Ties on ``turn`` are broken by role and text, and duplicates are kept.
    Rows with a null ``turn`` form a final part with a null ``part``; those with a null id form one conversation.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_groups(batches, ["conv_id", "part"]):
            for start, end in slice_bounds(
                RaggedArray(pc.binary_length(table["text"]).to_numpy(), offsets).sums()
            ):
                yield format_parts(
                    table[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                    template,
                )

    distribute_library(turns.sparkSession)
    non_null_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(
        col("conv_id").cast("long"),
        part_number(turns_per_part).alias("part"),
        "turn",
        *non_null_cols,
    )
    return (
        df.repartition("conv_id", "part")
        .sortWithinPartitions(*df.columns)
        .mapInArrow(format_partition, FORMATTED_SCHEMA)
    )


def format_parts(
    turns: pa.Table, part_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Format sorted turns into one row per part, as delimited by ``part_offsets``."""
    roles, contents = (
        RaggedArray.from_bytes(template.escape(turns[name]))
        for name in ("role", "text")
    )
    segments = (
        template.header_start,
        roles,
        template.header_end,
        contents,
        template.turn_end,
    )
    byte_lengths, char_lengths = np.empty((2, len(turns), len(segments)), np.int64)
    for i, segment in enumerate(segments):
        if isinstance(segment, str):
            byte_lengths[:, i], char_lengths[:, i] = len(segment.encode()), len(segment)
        else:
            byte_lengths[:, i] = segment.sizes
            char_lengths[:, i] = RaggedArray(
                segment.values & 0xC0 != 0x80, segment.bounds
            ).sums()

    byte_offsets = sizes_to_offsets(byte_lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for i, segment in enumerate(segments):
        starts = byte_offsets[i : -1 : len(segments)]
        if isinstance(segment, str):
            delimiter = np.frombuffer(segment.encode(), np.uint8)
            output[starts[:, None] + np.arange(len(delimiter))] = delimiter
        else:
            output[concat_ranges(starts, segment.sizes)] = segment.values

    char_offsets = sizes_to_offsets(char_lengths.sum(axis=1))
    content_ends = (
        char_offsets[1:]
        - len(template.turn_end)
        - np.repeat(char_offsets[part_offsets[:-1]], np.diff(part_offsets))
    )
    loss_mask = pc.equal(turns["role"], template.learned_role).to_numpy()
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_offsets[:-1]).combine_chunks(),
            "part": turns["part"].take(part_offsets[:-1]).combine_chunks(),
            "n_turns": np.diff(part_offsets),
            "formatted": RaggedArray(output, byte_offsets[part_offsets * len(segments)])
            .to_bytes()
            .view(pa.string()),
            "loss_starts": RaggedArray(content_ends - char_lengths[:, -2], part_offsets)
            .where(loss_mask)
            .to_arrow(),
            "loss_ends": RaggedArray(content_ends, part_offsets)
            .where(loss_mask)
            .to_arrow(),
        }
    )
