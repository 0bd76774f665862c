"""Token alignments against a plain loop over byte offsets; texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tonal.llm import alignments
from tonal.llm.alignments import token_alignments
from tonal.llm.vocabulary import default_piece_model, default_vocabulary, printed_bytes
from tonal.session import fresh_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    rng = random.Random(5)
    words = ["the", "Straße", "naïve", "don't", "漢字", "🙂🙂", "x1y2", "<|endoftext|>", "</s>", "=====", "\n", "\t\t", "  ",
             "tokenization", "é", "　", "\x1c!", "!?\x85", "3.14159", "हिन्दी"]
    mixed = lambda n: "".join(rng.choice(words) + rng.choice(["", " ", " ", "  ", "\n"]) for _ in range(n))
    return [None, "", " ", "a", "the same", "the same", "has ▁ in it", mixed(40), mixed(3000), "x" + "=" * 3000,
            " " * 700 + "end", "ab" * 2500, *(mixed(rng.randint(1, 30)) for _ in range(60))]


def expected(rows):
    a_model, b_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(
        model_file=f"{FOLDER}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    value = printed_bytes()
    a_text = lambda i: bytes(value[c] for c in a_model.id_to_token(i))
    b_text = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(
        i).replace("▁", " ").encode()
    groups, holders = [], Counter()
    for _, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole, found = (" " + (text or "")).encode(), []
        if text and b"".join(map(a_text, a)) == whole == b"".join(map(b_text, b)):
            ends = []
            for ids, of in ((a, a_text), (b, b_text)):
                at, own = 0, {}
                for k, i in enumerate(ids):
                    at += len(of(i))
                    own[at] = k + 1
                ends.append(own)
            i = j = 0
            for cut in sorted(ends[0].keys() & ends[1].keys()):
                found.append((a[i:ends[0][cut]], b[j:ends[1][cut]]))
                i, j = ends[0][cut], ends[1][cut]
        groups.append(found)
        holders.update({(x, y) for p, q in found for x in p for y in q})
    best = Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    for (doc_id, _), found in zip(rows, groups, strict=True):
        counts = [(best[x], holders[x, y]) for p, q in found for x in p for y in q]
        text = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in found)
        yield (doc_id, sum(len(p) for p, _ in found), sum(len(q) for _, q in found), len(found), len(counts),
               sum(x == y for x, y in counts), sum(y for _, y in counts),
               hashlib.sha256(text.encode()).hexdigest() if found else "")


def test_alignment_equals_a_plain_loop(spark):
    rows = [*enumerate(made_up_texts()), (None, "no id"), (7, "repeated id")]
    docs = spark.createDataFrame([(*r, "block", 3) for r in rows], "doc_id long, text string, block string, pair int")
    found = token_alignments(docs.repartition(3), default_vocabulary(), default_piece_model())
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_texts_that_end_in_a_space_or_hold_no_new_word(spark):
    rows = [(0, "one word "), (1, "a "), (2, "line\n "), (3, "two  "), (4, " "), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for part in (rows, rows[5:]):
        found = token_alignments(docs.where(f"doc_id >= {part[0][0]}"), default_vocabulary(), default_piece_model())
        assert sorted(map(tuple, found.collect())) == sorted(expected(part))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignments(docs, default_vocabulary(), default_piece_model()).collect() == []


def test_no_file_holds_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(alignments, "FILE_BLOCKS", 2)
    monkeypatch.setattr(alignments, "blocks", lambda values: ([x] for x in values))
    kept = []
    monkeypatch.setattr(alignments, "fresh_dir", lambda *x: kept.append(fresh_dir(*x)) or kept[-1])
    rows = [(i, f"text {i}") for i in range(7)]
    found = token_alignments(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                             default_vocabulary(), default_piece_model())
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))
    assert len(spark.read.parquet(kept[0]).inputFiles()) == 4
