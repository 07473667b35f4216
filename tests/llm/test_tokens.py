import random

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tillhouse.llm import tokens
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokens import Encoder, tokenizer_file

TEXT_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    *[
        "  ",
        " ",
        " ",
        "'s",
        "the",
        "X",
        "ΟΔΟΣ",
        "é",
        "à",
        "12",
        ".",
        ",",
        "!?",
        "»",
        "漢",
        "<|endoftext|>",
    ],
]


def assert_matches_reference_tokenizer(tokenizer_path: str) -> None:
    rng = random.Random(1)
    encoder = Encoder(tokenizer_path)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for _ in range(6):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(400)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        actual = [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_reference_with_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 900)
    assert_matches_reference_tokenizer(tokenizer_file(name))
    assert Encoder(tokenizer_file(name))._separators == tokens.WHITE_SPACE + b".,"


@pytest.mark.parametrize("pattern", [r" ?\S+\n*|\s+(?!\S)|\s+", r"[\s\S]{1,7}"])
def test_does_not_split_on_whitespace_when_tokenizer_merges_across_it(
    pattern, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    steps = [
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(False, use_regex=False),
    ]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    tokenizer.save(str(tmp_path / "other.json"))
    assert_matches_reference_tokenizer(str(tmp_path / "other.json"))


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_file(BYTE_TOKENIZER)
