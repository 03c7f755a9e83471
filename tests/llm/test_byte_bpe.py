"""Byte-level BPE by distinct words against the library on whole texts."""

import random

import numpy as np
import tiktoken

from matchlens.llm import byte_bpe
from tests.llm.conftest import ODD_TEXTS


def made_up_texts(n, seed=1):
    """Random strings made up for the test: white space of all kinds next to letters, digits, signs and markers."""
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "a", "Word", "né", "漢字", "١٢", "12", "½", "'s", "'", "'ll",
             ".", "!?", "_", "😀", "<|endoftext|>", "\x00", "é", "‍"]
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(n)]


def test_ids_equal_the_library(make_docs, tokenizers):
    texts = [*ODD_TEXTS, *made_up_texts(3000)]
    ranks = byte_bpe.rank_file(tokenizers)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode_documents(make_docs(texts), ranks, block_chars=3000)
    found = {r["id"]: r for r in encoded.withColumn("decoded", byte_bpe.decode_ids("ids", ranks)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode_ordinary(text or ""), repr(text)
        assert found[i]["decoded"] == (text or "").encode()


def test_stored_blocks_are_not_shuffled_again(make_docs, tokenizers):
    encoded = byte_bpe.encode_documents(make_docs(["one two", "two three"]), byte_bpe.rank_file(tokenizers))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(part") == 1 and plan.count("Exchange hashpartitioning(block") == 1
