"""Test that chat formatting round-trips losslessly. All turns are synthetic."""

import hashlib
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from wardlens.llm.chat import ChatCodec, ChatTemplate
from wardlens.llm.tables import CONVERSATIONS
from wardlens.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, read_tokenizer

TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<|endoftext|>",
    "\\",
    "<\\/turn>",
    "<",
    "\n",
    " ",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=6
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(read_tokenizer(), ChatTemplate())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_content_round_trips_without_special_token_injection(codec, turns):
    token_ids, loss_mask, formatted = codec.assemble(*zip(*turns))
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert codec.read(token_ids.tolist(), loss_mask.tolist()) == (turns, assistant_text)
    assert [formatted.count(token) for token in (*codec.marks, "<|endoftext|>")] == [
        len(turns)
    ] * 3 + [0]
    assert token_ids[token_ids >= 50256].tolist() == [50257, 50258, 50259] * len(turns)


@pytest.mark.parametrize("train_on_end", [False, True])
def test_token_ids_and_loss_mask_for_short_conversation(train_on_end):
    codec = ChatCodec(read_tokenizer(), ChatTemplate(train_on_end=train_on_end))
    token_ids, loss_mask, formatted = codec.assemble(
        ["user", "assistant"], ["Hi", "Hello world"]
    )
    assert (
        formatted == "<turn>user<text>Hi</turn><turn>assistant<text>Hello world</turn>"
    )
    assert (
        token_ids[loss_mask].tolist()
        == codec.encode("Hello world") + [50259] * train_on_end
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="exactly the text"):
        ChatCodec(
            read_tokenizer(
                Path(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
            ),
            ChatTemplate(),
        )
