"""Token alignment against a version that walks through one text at a time."""

from collections import Counter

from matchlens.llm import pieces, token_alignment, token_files
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_byte_bpe import made_up_texts


def walked_groups(a, b):
    """Groups of two lists of (id, bytes), cut where both have read the same number of bytes."""
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, read_a, read_b = [a[i][0]], [b[j][0]], len(a[i][1]), len(b[j][1])
        while read_a != read_b:
            if read_a < read_b:
                i += 1
                left.append(a[i][0])
                read_a += len(a[i][1])
            else:
                j += 1
                right.append(b[j][0])
                read_b += len(b[j][1])
        groups.append((left, right))
        i, j = i + 1, j + 1
    return groups


def test_alignment_equals_a_walk_through_each_text(make_docs, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = token_files.byte_tokenizer(tokenizers), pieces.piece_model(tokenizers)
    model_a, model_b = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    model_a.encode_special_tokens = True
    texts = [*ODD_TEXTS, "same text here", "don't stop", *made_up_texts(500, 7)]
    expected = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, b"x" * len(model_a.id_to_token(i))) for i in model_a.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if model_b.is_byte(i) else p.replace("▁", " ").encode())
             for i in model_b.encode(text or "") for p in [model_b.id_to_piece(i)]]
        expected.append(walked_groups(a, b) if b"".join(p for _, p in b) == whole and text else [])

    counts = Counter((left[-1], right[-1]) for groups in expected for left, right in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    docs = make_docs(texts)
    found = {r["id"]: r for r in token_alignment.align_documents(docs, first, second, block_chars=5000).collect()}
    assert len(found) == len(texts)
    for i, groups in enumerate(expected):
        links = [counts[left[-1], right[-1]] for left, right in groups]
        best = sum(n == highest[right[-1]] for n, (_, right) in zip(links, groups))
        printed = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        row = found[i]
        assert row["groups"] == printed, texts[i]
        assert (row["n_a"], row["n_b"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        assert (row["n_groups"], row["n_links"], row["n_best"], row["count_sum"]) == (len(groups), len(groups), best, sum(links))
