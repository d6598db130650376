"""Token ids against the tokenizers library, and the round trip through the binary shards."""

import os

import numpy as np
import pytest

from leakproof.llm import token_shards
from leakproof.llm.bpe import encode_and_decode, tokenizer_text
from leakproof.llm.perfect_hash import PerfectHash

#: Made-up texts with special tokens' strings, odd white space, accents that compose, and no letters.
TEXTS = [
    "The cat's hat, it'll do. THE END", "", None, "  \n\t ", "a<|endoftext|>b c", "<|startoftext", "x—,y z",
    "é,a ́b", "a< ̸ ≮", "12,345.6 kg", " lead and trail \n", "\U0001f642!\U0001f642 !", "word " * 3000, "x" * 5000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_match_the_library(spark, name):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = encode_and_decode(docs, tokenizer_text(name)).collect()
    assert len(rows) == 2 * len(TEXTS)
    for doc, ids, decoded in rows:
        expected = library.encode((TEXTS + TEXTS)[doc] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_shards_give_back_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SEGMENT_IDS", 1000)
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (1, "twice"), (1, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, path, tokenizer_text(), 2)
    last = lambda r: (r[0] is None, r[0] or 0, r[1])
    encoded = encode_and_decode(docs.distinct(), tokenizer_text()).collect()
    expected = sorted([(r[0], np.frombuffer(r[1], "<u4").tolist() + [2]) for r in encoded], key=last)
    found = sorted(token_shards.read_documents(spark, path).collect(), key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(got, key=last) == expected
    assert [r["start"] for r in found] == [sum(len(ids) for _, ids in got[:k]) for k in range(len(got))]
    # Documents without an id of their own come last: the one without any, and one of the two texts of id 1.
    own = [k for k, _ in got[:-2]]
    assert own == sorted(set(own)) and {k for k, _ in got[-2:]} == {None, 1}
    some = {r[0]: np.frombuffer(r[1], "<u4").tolist() for r in token_shards.look_up(spark, path, [1, -20, 5000, 3]).collect()}
    assert set(some) == {1, -20} and all((k, ids) in got for k, ids in some.items())
    assert token_shards.look_up(spark, path, []).count() == 0


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(docs, tokenizer_text()).count() == 0
    token_shards.write_token_shards(docs, str(tmp_path / "none"), tokenizer_text(), 2)
    assert token_shards.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 5000))
    copy = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(copy(keys).tolist()) == list(range(len(keys)))


def test_long_words_whose_sums_are_equal(spark):
    """Two made-up words of two letters: the Thue-Morse order and its opposite."""
    from tokenizers import Tokenizer

    words = ["".join(letters[k.bit_count() % 2] for k in range(1024)) for letters in ("ab", "ba")]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").coalesce(1)
    for doc, ids, _ in encode_and_decode(docs, tokenizer_text()).collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(words[doc], add_special_tokens=False).ids
