"""Tests for chat formatting that parse the output back into turns. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from tillmart.frames import create_small_df
from tillmart.llm.chat import ChatTemplate, format_conversations

TEXT_FRAGMENTS = [
    *"<|>/s\\\né😀 ",
    "</s>",
    "</s>\n",
    "<|",
    "|>\n",
    "[INST]",
    "<<SYS>>",
    "<|im_end|>\n",
    "<|assistant|>\n",
]
CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", "«sep»", "<|im_end|>\n", other_controls=()
)


def create_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns_df.withColumns({"part": lit("extra"), "formatted": lit("extra")})


def test_formats_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "[INST] hi")]
    result = format_conversations(create_turns_df(spark, rows)).first()
    assert result.formatted == "<|user|>\n[\\INST] hi</s>\n<|assistant|>\né<\\/s></s>\n"
    assert [
        result.formatted[a:b]
        for a, b in zip(result.loss_starts, result.loss_ends, strict=True)
    ] == ["é<\\/s>"]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_turns_round_trip(spark, configure, template):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(11)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 8)))

    def random_row():
        role = rng.choice(["user", "assistant", "assistant", None, random_text()])
        conv_id = rng.choice([None, 0, 0, 0, *range(30)])
        turn = rng.choice([None, *range(-3, 25)])
        return conv_id, turn, role, rng.choice([None, random_text()])

    rows = [random_row() for _ in range(900)] + [
        (77, 0, "assistant", "long é " * 400_000)
    ]
    rows += rows[:20]
    expected = defaultdict(list)
    for conv_id, _, role, content in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", content or ""))

    actual = defaultdict(list)
    for part in (
        format_conversations(create_turns_df(spark, rows), template, 10)
        .orderBy(asc_nulls_last("part"))
        .collect()
    ):
        turns = template.parse(part.formatted)
        loss_spans = [
            part.formatted[a:b]
            for a, b in zip(part.loss_starts, part.loss_ends, strict=True)
        ]
        assert list(map(template.unescape, loss_spans)) == [
            content for role, content in turns if role == "assistant"
        ]
        assert (
            part.n_turns
            == len(turns)
            == part.formatted.count(template.turn_end.strip())
        )
        assert not any(control in part.formatted for control in template.other_controls)
        actual[part.conv_id] += turns
    assert actual == expected


def test_handles_empty_input(spark):
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end="###\n")
