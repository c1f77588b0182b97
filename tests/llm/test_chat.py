from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.chat import ChatTemplate, format_chats
from starloom.llm.chat_digests import digest_chats
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, values

CHAT_ML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)
FRAGMENTS = [
    *"\\#01 :\né",
    "###",
    "</turn>",
    "</tu",
    "rn>",
    "<|im_end|>",
    "<|im_",
    "end|>",
]


def turns(spark, rows):
    """Build a DataFrame of chat turns. All turns in this file are synthetic."""
    df = make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_clashing_columns(df.repartition(3))


def test_formats_turns_with_assistant_only_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Oui 😀 </turn>"),
        (1, 0, "user", "\\### é"),
        (2, 0, "user", "x"),
    ]
    first, second = sorted(format_chats(turns(spark, rows)).collect())
    assert (
        first.text == "### user:\n\\\\\\0 é</turn>\n### assistant:\nOui 😀 \\1</turn>\n"
    )
    assert [first.text[span.start : span.end] for span in first.loss_spans] == [
        "Oui 😀 \\1"
    ]
    assert tuple(second) == (2, None, "### user:\nx</turn>\n", [])


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
@settings(database=None, deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.sampled_from(FRAGMENTS)).map("".join)] * 2)))
def test_escaping_prevents_turn_injection(template, messages):
    formatted = ""
    for role, text in messages:
        header = template.escape(pa.array([role]), is_role=True)[0].as_py()
        content = template.escape(pa.array([text]))[0].as_py()
        assert not any(control in content for control in template.controls)
        formatted += (
            template.start + header + template.after_role + content + template.end
        )
    assert list(template.turns(formatted)) == messages


def test_handles_nulls_ties_and_duplicate_rows(either_spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "y"),
        (1, 5, "b", "x"),
        (1, 5, "b", "x"),
    ]
    rows += [(1, -1, None, None), (None, 1, "c", "2"), (None, 0, "c", "1")]
    formatted = values(
        format_chats(turns(either_spark, rows), CHAT_ML), "conv_id", "text"
    )
    assert [(conv_id, list(CHAT_ML.turns(text))) for conv_id, text in formatted] == [
        (None, [("c", "1"), ("c", "2")]),
        (1, [("", ""), ("b", "x"), ("b", "x"), ("b", "y"), ("a", "last")]),
    ]


def test_splits_large_conversation_into_parts_without_data_loss(either_spark):
    messages = [(("user", "assistant")[n % 2], f"### é{n}") for n in range(10_000)]
    messages[7] = ("assistant", "long " * 600_000)
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)] + [
        (2, 0, "user", "")
    ]
    formatted = format_chats(turns(either_spark, rows), part_bytes=100_000)
    assert formatted.where("conv_id = 1").count() > 20
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages).encode()
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    expected_loss_fields = (
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )
    assert values(digest_chats(formatted).drop("formatted_chars")) == [
        (1, 10_000, sha256(transcript).hexdigest(), *expected_loss_fields),
        (2, 1, sha256(b"user\n\n").hexdigest(), 0, sha256(b"").hexdigest()),
    ]


def test_distributes_duplicate_turns_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    formatted = format_chats(
        turns(session, [(1, None, "user", "hi")] * 3_000), part_bytes=500_000
    )
    parts = formatted.collect()
    assert len({part.part[0] for part in parts}) > 1
    assert "".join(part.text for part in parts) == "### user:\nhi</turn>\n" * 3_000


def test_handles_empty_input(spark):
    assert digest_chats(format_chats(turns(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "flaw", [{"controls": ("###",)}, {"end": "###"}, {"after_role": "\\"}]
)
def test_rejects_ambiguous_templates(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)
