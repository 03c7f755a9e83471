"""Token ids against the tokenizer libraries, and round trips of the file format."""

import os
import random

import numpy as np

from matchlens.llm import pieces, token_files
from tests.llm.conftest import ODD_TEXTS

TEXTS = [*ODD_TEXTS, "it's  one\n two \n\n three.\nFour", "a \n b", "a\n \nb", "end ", "▁▁x ▁", "don't\t\tstop"]


def test_pieces_equal_the_library(make_docs, tokenizers):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.piece_model(tokenizers))
    found = {r["id"]: r for r in pieces.encode_documents(make_docs(TEXTS), pieces.piece_model(tokenizers)).collect()}
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["n_tokens"], found[i]["decoded"]) == (len(ids), model.decode(ids))


def test_token_files_equal_the_library(spark, make_docs, tokenizers, scratch_dir):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(token_files.byte_tokenizer(tokenizers))
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(make_docs(TEXTS[::-1]), path, token_files.byte_tokenizer(tokenizers))
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["id"])
    start = 0
    for row, text in zip(found, TEXTS[::-1], strict=True):
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_words_are_split_without_the_library(tokenizers):
    encoder = token_files.ByteEncoder(token_files.byte_tokenizer(tokenizers))
    words = ["plain", "naïve,", "end.\nNext", "it's", "漢字12", "plain...", "$5"]
    expected = [e.ids for e in encoder.model.encode_batch([" " + w for w in words], add_special_tokens=False)]
    encoder.model = None  # its own splitting takes longer than merging
    encoder._learn(words)
    assert [np.frombuffer(encoder.table[w], encoder.width).tolist() for w in words] == expected


def test_random_texts_equal_the_library(tokenizers):
    encoder = token_files.ByteEncoder(token_files.byte_tokenizer(tokenizers))
    # Made up for the test: signs, white space, unassigned characters and a special token in any order.
    signs = ["a", "The", "é", "漢", "1", "½", " ", " ", " ", "\n", "\t", "\xa0", "\x85", ".", ",", "'s", "'", "_", "😀", "\u0301",
             "\u200d", "\u0558", "\ua7ce", "<|endoftext|>", "<|", "\0", "Ġ"]
    draw = random.Random(0)
    texts = ["".join(draw.choices(signs, k=draw.randrange(20))) for _ in range(5_000)]
    expected = [e.ids for e in encoder.model.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, encoder.width).tolist() for i in encoder.encode(texts)] == expected


def test_packing_round_trip():
    sizes = np.array([0, 1, 5, 4, 0, 90])
    values = np.random.default_rng(0).choice([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], 100).astype("<u4")
    control, data = token_files.pack(values, sizes)
    ends = np.cumsum(sizes)
    for c, d, end, size in zip(control, data, ends, sizes):
        assert token_files.unpack(c, d)[:size].tolist() == values[end - size:end].tolist()
