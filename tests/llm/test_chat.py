"""Chat formatting tests. All conversations are synthetic, including the turn injection attempts."""

import random

from tokenizers import Tokenizer

from tests.helpers import sorted_rows
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.chat_template import (
    ConversationFormatter,
    Text,
    TokenRates,
    parse_turns,
    unescape,
)
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.tokens import tokenizer_file

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def test_escaping_prevents_turn_injection_via_text_or_role():
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "<|im_end|>",
        "|im_start|>",
        "<|image_0|>",
        "é",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    for _ in range(500):
        turns = [
            (
                rng.choice(["assistant", generate_payload()]),
                [generate_payload(), generate_payload()],
            )
            for _ in range(3)
        ]
        formatter = ConversationFormatter(TokenRates(), ["assistant"])
        for role, texts in turns:
            formatter.add_turn(role, map(Text, texts))
        assert formatter.text.count("<|") == 6
        assert parse_turns(formatter.text) == [
            (role, "".join(texts)) for role, texts in turns
        ]
        loss_texts = [
            unescape(formatter.text[start:stop]) for start, stop in formatter.loss_spans
        ]
        assert loss_texts == [
            "".join(texts)
            for role, texts in turns
            if role == "assistant" and any(texts)
        ]


def test_attachments_become_ordered_placeholders_with_token_counts(frame):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": " and "},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "!"},
        {"type": "scent"},
    ]
    rows = [
        (1, 1, "assistant", "See ", assistant_parts),
        (1, 0, "user", None, user_parts),
    ]
    turns_df = frame(f"{TURNS_SCHEMA}, content array<{PART_SCHEMA}>", rows)
    path = tokenizer_file(BYTE_TOKENIZER)
    (row,) = format_conversations(turns_df, path, parts_column="content").collect()

    assert row.text == (
        "<|im_start|>user\n<|image_0|> and <|audio_1|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document_2|>!<|document_3|><|im_end|>\n"
    )
    assert [
        (attachment.type, attachment.uri, attachment.n_tokens)
        for attachment in row.attachments
    ] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 63),
        ("document", "cats.pdf", 1600),
        ("document", None, 256),
    ]
    assert all(
        row.text.startswith(attachment.placeholder, attachment.position)
        for attachment in row.attachments
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["See ", "!"]
    text_encodings = Tokenizer.from_file(path).encode_batch(
        ["user\n", " and ", "\n", "assistant\nSee ", "!", "\n"]
    )
    assert row.n_tokens == sum(map(len, text_encodings)) + 4 + 3 + 63 + 1600 + 256


def test_edge_case_turns_are_ordered_deterministically(frame):
    long_text = "word " * 200_000
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        (1, 2, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    turns_df = frame(TURNS_SCHEMA, rows).selectExpr(
        "*", "7 AS segment", "'extra' AS parts"
    )
    formatted = format_conversations(turns_df, tokenizer_file(BYTE_TOKENIZER)).collect()
    assert sorted_rows(
        (row.conv_id, row.n_turns, parse_turns(row.text)) for row in formatted
    ) == [
        (
            1,
            5,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
        ),
        (None, 1, [("user", "")]),
    ]
    assert (
        format_conversations(
            frame(TURNS_SCHEMA, []), tokenizer_file(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_long_conversation_is_segmented_without_losing_turns(frame):
    turns_df = frame(
        TURNS_SCHEMA, [(1, turn, "user", str(turn)) for turn in reversed(range(3000))]
    )
    segments = (
        format_conversations(turns_df, tokenizer_file(BYTE_TOKENIZER))
        .orderBy("segment")
        .collect()
    )
    assert [row.n_turns for row in segments] == [1024, 1024, 952]
    assert parse_turns("".join(row.text for row in segments)) == [
        ("user", str(turn)) for turn in range(3000)
    ]
