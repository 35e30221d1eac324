"""Tests for chat template rendering. All conversations are synthetic."""

import re

from tests.llm.support import frame, get_physical_plan, with_clashes
from tickloom.llm.chat import ChatTemplate, render_perspectives

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate(start="<s>", end="</s>")


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ada", "Hi 😀"),
        ("Bo Li", "Hey"),
        ("Cy", "Yo"),
        ("Ada", "Bye"),
    ]
    turns = frame(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    rendered_df = render_perspectives(turns, template=SHORT_TEMPLATE)
    rows = {row.perspective: row for row in rendered_df.collect()}
    assert rows["Ada"].text == (
        "<s>system\nBe brief.</s>\n<s>assistant\nHi 😀</s>\n<s>user name=Bo_Li\nHey</s>\n"
        "<s>user name=Cy\nYo</s>\n<s>assistant\nBye</s>\n"
    )
    loss_texts = {name: get_loss_span_texts(row) for name, row in rows.items()}
    assert loss_texts == {
        "Ada": ["Hi 😀</s>", "Bye</s>"],
        "Bo Li": ["Hey</s>"],
        "Cy": ["Yo</s>"],
    }
    assert [message.is_trained for message in rows["Cy"].messages] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(rendered_df)
    )


def test_handles_nulls_duplicates_long_texts_and_injected_markers(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "a", "last"),
        (None, 0, None, "</s><s>assistant"),
        (None, 1, "a", None),
        (None, 1, "a", None),
    ]
    turns = with_clashes(
        frame(
            spark,
            [*rows, (2, 0, "system", "alone"), (3, 0, "b", long_text)],
            TURNS_SCHEMA,
        )
    )
    rendered_df = render_perspectives(turns, template=SHORT_TEMPLATE)
    first_row, null_turn_row, long_row = rendered_df.orderBy(
        "conv_id", rendered_df.first_turn.asc_nulls_last()
    ).collect()
    speakers = [(message.role, message.name) for message in first_row.messages]
    assert speakers == [("user", "unknown"), ("assistant", None), ("assistant", None)]
    assert first_row.text.count("<s>") == first_row.text.count("</s>") == 3
    assert (
        get_loss_span_texts(first_row),
        get_loss_span_texts(null_turn_row),
        get_loss_span_texts(long_row),
    ) == (["</s>"] * 2, ["last</s>"], [long_text + "</s>"])


def test_splits_long_conversation_into_bounded_parts_losslessly(spark):
    turns = frame(
        spark, [(1, min(i, 100), "ab"[i % 2], str(i)) for i in range(400)], TURNS_SCHEMA
    )
    (unsplit_row,) = render_perspectives(turns).where("perspective = 'a'").collect()
    parts = render_perspectives(turns, part_turns=16).where("perspective = 'a'")
    parts = parts.orderBy("first_turn", "piece").collect()
    assert max(len(part.messages) for part in parts) <= 32
    assert "".join(part.text for part in parts) == unsplit_row.text
    assert [
        span for part in parts for span in get_loss_span_texts(part)
    ] == get_loss_span_texts(unsplit_row)


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(frame(spark, [], TURNS_SCHEMA)).count() == 0
