import hashlib
import os
import re
from collections import Counter

from sunledger.llm import token_alignment

TEXTS = [
    None, "", " ", "a", "It's <|endoftext|> <s> <0x41> 12", "changed▁here", "two  spaces \n\n x\t", "é ﬁ 漢字 🙂\x00", "naïve " * 50,
    "The cat sat on the mat.", "The cat sat on the mat.", "word " * 30_000, " " * 300_000, "z" * 5000,
]  # fmt: off


def byte_table():
    """Byte-level characters as bytes: printable ones stand for themselves, the rest follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    as_byte = byte_table()
    aligned = []
    for text in texts:
        groups = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            left = [(i, bytes(as_byte[c] for c in a.id_to_token(i))) for i in ids]
            right = []
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                single = re.fullmatch("<0x(..)>", piece)
                right.append((i, bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()))
            whole = (" " + text).encode()
            if b"".join(x for _, x in left) == whole == b"".join(x for _, x in right):
                at_a = at_b = 0
                group = ([], [])
                while left or right:
                    side = at_a > at_b
                    i, x = (right if side else left).pop(0)
                    group[side].append(i)
                    at_a, at_b = (at_a, at_b + len(x)) if side else (at_a + len(x), at_b)
                    if at_a == at_b:
                        groups.append(group)
                        group = ([], [])
        aligned.append(groups)
    return aligned


def test_figures_equal_a_token_by_token_reading(spark):
    aligned = brute_force(TEXTS)
    counts = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(3)
    got = {r["doc_id"]: r for r in token_alignment.alignment_statistics(docs).collect()}
    assert len(got) == len(TEXTS)
    assert sum(not g for g in aligned) == 3  # null, empty and the text with U+2581
    for i, groups in enumerate(aligned):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert got[i][1:] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )
    lists = {r["doc_id"]: [(g["a"], g["b"]) for g in r["groups"]] for r in token_alignment.aligned_tokens(docs).collect()}
    assert [lists[i] for i in range(len(TEXTS))] == aligned
    assert token_alignment.alignment_statistics(docs.limit(0)).count() == 0
