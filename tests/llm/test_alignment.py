"""Alignment of two tokenizers against a plain version built on the libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from attrition.llm import alignment
from attrition.llm.alignment import align_documents, align_tokenizers, merge_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Hello there, world", None, "", " ", "  two  spaces ", "naïve café ‘quoted’ 東京 🙂\n\ttabs", "a <|endoftext|> b </s> <unk>",
    "under▁score", "Hello there, world", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "0123456789" * 30, "x\0y\0\0z", "don't  stop\r\n",
    "The quick brown fox jumps over the lazy dog. " * 40,
]


def test_merge_finds_common_ends():
    rng = np.random.default_rng(5)
    for size in (0, 1, 7, 100, 3000):
        for steps in (1, 2, 13, 512):
            a = np.unique(rng.integers(1, 2 * size + 2, size))
            b = np.unique(rng.integers(1, 2 * size + 2, rng.integers(0, size + 1)))
            i, j = merge_ends(a, b, steps)
            _, want_i, want_j = np.intersect1d(a, b, return_indices=True)
            assert i.tolist() == want_i.tolist() and j.tolist() == want_j.tolist()


def _plain(texts):
    """Groups of each text as lists of ids, found one position at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    letters = {v: k for k, v in enumerate(_letters())}
    out = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spelt_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        groups, whole = [], (" " + (text or "")).encode()
        if text and b"".join(spelt_a) == whole == b"".join(spelt_b):
            ends_a, ends_b = np.cumsum([len(s) for s in spelt_a]).tolist(), np.cumsum([len(s) for s in spelt_b]).tolist()
            start = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
                start = end
        out.append(groups)
    return out


def _letters():
    """The letters for bytes 0 to 255, as the byte-level pre-tokenizer writes them."""
    from tokenizers import pre_tokenizers

    known = {}
    for c in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)]):
        written = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(c)
        known.update(zip(c.encode(), "".join(w for w, _ in written)))
    return [known.get(b, chr(0x10000 + b)) for b in range(256)]


@pytest.mark.parametrize("block", [alignment.BLOCK_PAIRS, 7])
def test_equals_plain_version(spark, tmp_path, monkeypatch, block):
    """Whole results, also when the pair table takes several passes."""
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    df = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    rows = {r["doc_id"]: r for r in align_tokenizers(df, *FILES, str(tmp_path / "out")).collect()}
    plain = _plain(TEXTS)
    counts = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert len(rows) == len(TEXTS) and not plain[TEXTS.index("under▁score")] and plain[6]
    for i, groups in enumerate(plain):
        r, links = rows[i if i != 3 else None], [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert r["n_groups"] == r["n_links"] == len(groups)
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert r["count_sum"] == sum(counts[p] for p in links) and r["n_best"] == sum(counts[p] == most[p[1]] for p in links)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert align_documents(spark, str(tmp_path)).count() == 0
