import os

import numpy as np

from petrofold.llm.tokens import IdEncoder, id_encoder


def test_an_encoder_keeps_the_words_it_knows():
    file = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    first = id_encoder(file).encode(["some words", "words"])
    assert "words" in id_encoder(file).memo.known
    assert id_encoder(file).encode(["some words", "words"]) == first


def test_words_encoded_together_have_their_own_ids():
    encoder = IdEncoder(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    # Made up: words with the control character that parts them, a special token and accents on their own.
    words = ["don't", "", "a\x01b", "\x01", "<|endoftext|>", "́e", "é", "ÉCOLE", "x²", "12.5", *[f"word{n}" for n in range(300)]]
    alone = [np.array(encoder.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    asked = []
    ids = encoder._ids
    encoder._ids = lambda texts: asked.extend(texts) or ids(texts)
    assert encoder._encode(words) == alone and encoder._encode(words[10:]) == alone[10:]
    assert len(asked) < 120
    assert encoder.encode([" ".join(words)] * 300) == [b"".join(alone)] * 300


def test_a_process_keeps_a_bounded_number_of_words():
    encoder = IdEncoder(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    for start in range(0, 300_000, 50_000):
        encoder.encode([" ".join(map(str, range(start, start + 50_000)))])
    assert len(encoder.memo.known) <= 250_000
