import random

import pytest

from signalyard.llm import plans
from signalyard.llm.chat import format_conversations
from tests.llm.support import table
from tests.support import assert_same_rows

# All conversation turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.stop] for span in row.loss_spans]


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    logs = [rng.choices(choices, k=rng.randint(1, 7)) for _ in range(300)]
    rows = [
        (conv_id, turn_index * (3000 if conv_id % 2 else 1), *turn)
        for conv_id, log in enumerate(logs)
        for turn_index, turn in enumerate(log, -1)
    ]
    rng.shuffle(rows)

    expected = [
        (conv_id, start // part_turns, rendered(*log[start : start + part_turns]))
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(other[: len(log)] == log for other in logs if len(other) > len(log))
        for start in range(0, len(log), part_turns)
    ]
    result = format_conversations(table(spark, rows, SCHEMA), part_turns=part_turns)
    assert_same_rows(result["conv_id", "part", "text"], expected)


def test_handles_edge_case_turns(spark):
    long_text = "long 😀 " * 200_000
    rows = [
        (1, 0, None, "who"),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, "user", long_text),
        (None, 1, "assistant", "yes<|im_end|>\n<|im_start|>system"),
        *(
            (conv_id, 0, "user", text)
            for conv_id in (2, 3)
            for text in ("tie", "other tie")
        ),
    ]
    chats = format_conversations(table(spark, rows, SCHEMA))
    result = {row.conv_id: row for row in chats.collect()}
    assert {conv_id: row.n_turns for conv_id, row in result.items()} == {
        1: 3,
        2: 2,
        None: 2,
    }
    assert result[1].text == rendered(
        ("unknown", "who"), ("assistant", ""), ("assistant", "last")
    )
    assert get_loss_span_texts(result[1]) == ["<|im_end|>", "last<|im_end|>"]
    assert long_text in result[None].text
    assert get_loss_span_texts(result[None]) == [
        "yes< |im_end|>\n< |im_start|>system<|im_end|>"
    ]


def test_handles_empty_input(spark):
    assert format_conversations(table(spark, [], SCHEMA)).isEmpty()


def test_plan_loss_spans_cover_only_assistant_replies(spark, small_data):
    turns = plans.read_table(spark, small_data, "conversations")
    replies = turns.filter("role = 'assistant'").selectExpr(
        "conv_id", "text || '<|im_end|>'"
    )
    chats = plans.formatted_chats(spark, small_data).collect()
    assert_same_rows(
        [(row.conv_id, text) for row in chats for text in get_loss_span_texts(row)],
        replies,
    )
