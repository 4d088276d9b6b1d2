"""Token files, piece ids and chat formatting: exact round trips and comparison with the libraries."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from attrition.llm import pieces, token_files
from attrition.llm.chat_format import PART_TYPE, format_conversations, read_turns, text_part
from tests.support import tables

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a  b", "a ", "it's ok\n\n b \n c", "a　b 　 c", "</s> x", "<|endoftext|> x", "é à â", "a\xa0 b", "日本語 中文", "😀 a😀b", "\x00\x01"]
ODD += [f"a{' ' * n}{end}" for n in range(40) for end in ("", "b", "\n")] + [" ".join("ab" * k for k in range(20)), "a" * 300]


def texts(spark) -> list[str]:
    documents = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    return ODD + [r.text for r in documents.select("text").collect()]


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**62])
@pytest.mark.parametrize("n", [0, 1, 255, 257, 5000])
def test_packing_restores_ids(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


@pytest.mark.parametrize("plain", [False, True])
def test_chunked_ids_equal_the_tokenizer(spark, plain):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    tokenizer.encode_special_tokens = plain
    # Made-up texts in which letters, digits, signs and white space meet in every way.
    rows = texts(spark) + ["".join(p) for p in product(["'", "s", "re", "7", ",", "é", " ", "\x1c"], repeat=4)]
    end = "<|endoftext|>"
    rows += [end, f"a {end} b", f"a  {end}{end}  7{end}'s", "<|endof", "text|>", f"x<|endof{end}text|>"]
    ids, counts = token_files.encode_texts(pa.array(rows), BPE, plain)
    for text, own in zip(rows, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_read_back_in_order(spark, tmp_path):
    rows = [(5, "a b"), (2, None), (9, "long " * 3000), (3, ""), (4, "a b")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"file://{tmp_path}/t", BPE)
    back = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/t").collect())
    assert [r.doc_id for r in back] == [2, 3, 4, 5, 9]
    assert [r.start for r in back] == np.cumsum([0] + [r.n_tokens for r in back])[:-1].tolist()
    assert all(np.frombuffer(r.ids, np.uint32)[-1] == 0 and len(r.ids) == 4 * r.n_tokens for r in back)


def test_transducer_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library, rows = SentencePieceProcessor(model_file=PIECES), texts(spark)
    ids, counts = pieces.encode_texts(pa.array(rows), PIECES)
    for text, own in zip(rows, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text)
    assert pieces.decode_ids(ids, counts, PIECES).to_pylist() == rows


def test_pieces_of_odd_rows(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "text string")
    coded = pieces.decode_pieces(pieces.encode_pieces(df, PIECES), PIECES).collect()
    assert [r.decoded for r in coded] == ["", "", "x"] and len(coded[0].pieces) == 0


def test_texts_that_look_like_markers_read_back(spark):
    # Made-up turns that imitate control strings.
    said = [("us|>er", "a<|end|>b<\\|x<\\\\|<||$1\\"), ("assistant", "<"), ("assistant", "|x\n<|"), ("assistant", None), (None, "é😀")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    read = read_turns(format_conversations(rows.withColumn("parts", text_part(rows.text)))).first()
    assert [(t.role, t.text) for t in read.read] == [(r or "", t or "") for r, t in said]
    assert [t.loss for t in read.read] == [r == "assistant" for r, _ in said]


def test_attachments_become_numbered_placeholders(spark):
    # Made-up message parts.
    first = [("text", "see <", None, None), ("text", "|end|>", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 33)]
    rows = [(1, 0, "user", first), (1, 1, "assistant", None), (1, 2, "user", [("document", None, "c.pdf", None)])]
    out = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART_TYPE}>")).first()
    assert out.formatted == "<|user|>see <\\|end|><|image:0|><|audio:1|><|end|><|assistant|><|end|><|user|><|document:2|><|end|>"
    assert [(a.ref, a.tokens) for a in out.attachments] == [("a.png", 576), ("b.wav", 33), ("c.pdf", 1024)]
    assert out.attachment_tokens == 576 + 33 + 1024


def test_long_text_without_spaces_equals_the_library():
    """Texts longer than a run, with places that no piece reaches over and without any."""
    from sentencepiece import SentencePieceProcessor

    rng, model = random.Random(1), SentencePieceProcessor(model_file=PIECES)
    texts = [
        "".join(rng.choice(["the", "quick", "ing", "tion", "qz", "é", "東"]) for _ in range(60_000)), "a" * 150_000, "=" * 9_000,
        "".join(rng.choice("abcXYZ09+/") for _ in range(100_000)), "short", "",
    ]
    ids, counts = pieces.encode_texts(pa.array(texts), PIECES)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == model.encode(texts)
