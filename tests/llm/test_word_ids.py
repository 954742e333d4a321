"""Token ids looked up word by word against the tokenizer on the whole text."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from skyroutes.llm.packing import WordIds

TEXTS = [
    'He paid 50%, (see foo). "Yes", they said". Then [1], [2]. and so on...',
    "plain words, here. 3, 4.5, 6. e.g., it's. ,. ... .,a a., b.,",
    "Été, Größe. 日本語。, ½. x². “quoted”, (a.), <b>. c++, हिन्दी.",
]


def test_words_with_punctuation_before_their_last_dot_or_comma():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    for text, ids in zip(TEXTS, WordIds(definition).encode(TEXTS)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)
