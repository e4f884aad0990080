"""BPE against the tokenizers library, on made-up and generated texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm.bpe import LONGEST, ByteBpe, _pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair():
    return ByteBpe(FILE), Tokenizer.from_file(FILE)


def check(pair, texts):
    ours, theirs = pair
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        want = theirs.encode(text, add_special_tokens=False).ids
        assert ids == want, text
        assert ours.decode(ids) == theirs.decode(want, skip_special_tokens=False)


def test_odd_texts(pair):
    check(
        pair,
        ["", " ", "  ", "a  b", "a \n b", "aaaaaaaaaaaaa aaaa", "it's  we'll 'S", "<|endoftext|>", " <|endoftext|> x",
         "x <|endoftext|><|endoftext|>", "x y  z", "\x1c \x1c\x1f a", "é́ 漢字 🙂🙂", "a\r\n\r\n b\t", "1234 56७",
         "end ", "   a", "\x00 \x85 b", "ab" * 3000],
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\tabthe's.<|>é \x1c"), st.characters(codec="utf-8"))), max_size=4))
def test_any_text(pair, texts):
    check(pair, texts)


def test_long_pieces_are_not_remembered(pair):
    # Made-up text without spaces: one piece each, encoded right and then forgotten.
    texts = ["漢字かな" * 500 + str(i) for i in range(20)]
    check(pair, texts)
    remembered = _pieces[FILE]
    assert not any(text in remembered for text in texts) and max(map(len, remembered)) <= LONGEST
    assert pair[0].encode([]) == []
