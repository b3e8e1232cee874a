import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from churnscope.llm import token_files
from churnscope.llm.lexicon_bpe import Lexicon, compile_lexicon, encode_documents
from churnscope.llm.pretokens import encode_words, load_tokenizer
from churnscope.llm.token_counts import count_tokens
from churnscope.llm.token_files import PieceIds, pack, read_token_files, unpack, write_token_files
from tests.llm.conftest import reference_ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack(*pack(ids), len(ids)) == ids).all()


@given(st.dictionaries(st.text("abcé", max_size=6), st.lists(st.integers(0, 9), max_size=3)),
       st.lists(st.text("abcé", max_size=7), min_size=1))
def test_lexicon_holds_its_words_only(entries, others):
    words = [*entries, *others]
    found = Lexicon(compile_lexicon(entries)).find([w.encode() for w in words])
    assert [None if f is None else f.tolist() for f in found] == [entries.get(w) for w in words]


@pytest.mark.parametrize("frequent", [3, 1000])
def test_counts_equal_the_library(odd_docs, empty_docs, word_tokenizer, frequent):
    rows = sorted(map(tuple, count_tokens(odd_docs, word_tokenizer, frequent).collect()), key=str)
    assert rows == sorted(((r.doc_id, len((r.text or "").encode()), len(reference_ids(word_tokenizer, r.text)))
                           for r in odd_docs.collect()), key=str)
    assert count_tokens(empty_docs, word_tokenizer).count() == 0


def test_token_files_hold_documents_in_order(spark, odd_docs, empty_docs, byte_tokenizer, tmp_path):
    write_token_files(odd_docs, f"{tmp_path}/t", byte_tokenizer, end_id=2, ids_per_row=500)
    found = sorted(map(tuple, read_token_files(spark, f"{tmp_path}/t").collect()), key=lambda r: r[1])
    start, expected = 0, []
    for row in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = [*reference_ids(byte_tokenizer, row.text), 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    write_token_files(empty_docs, f"{tmp_path}/e", byte_tokenizer, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/e").count() == 0


@settings(deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("abzÉß×÷ªд½²\u0301 '.,&-_1\n\t\x1c\x85\u3000語") | st.characters(codec="utf-8"))))
def test_remembered_pieces_equal_the_library(byte_tokenizer, texts):
    texts += ["it's we'LL don't", "naïve,Straße.", "xд x1 x\u0301 x½", "a<|endoftext|>b"]
    known = PieceIds(byte_tokenizer, limit=5)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in known.of_each(texts)] == [
            e.ids for e in load_tokenizer(byte_tokenizer).encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_symbol_follows(byte_tokenizer, monkeypatch):
    seen = []
    monkeypatch.setattr(token_files, "encode_words",
                        lambda path, words: seen.extend(words) or encode_words(path, words))
    PieceIds(byte_tokenizer).of_each(["so zwirbel, zwirbel. zwirbel", "a zwirbel!"])
    assert seen.count(" zwirbel") == 1 and not any("zwirbel" in x and x != " zwirbel" for x in seen)


@pytest.mark.parametrize("words", [2, 1000])
def test_encoding_and_decoding_equal_the_library(odd_docs, empty_docs, word_tokenizer, words):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(word_tokenizer)
    expected = [(r.doc_id, ids := reference_ids(word_tokenizer, r.text),
                 library.decode(ids, skip_special_tokens=False)) for r in odd_docs.collect()]
    found = encode_documents(odd_docs, word_tokenizer, words).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    digests = encode_documents(odd_docs, word_tokenizer, words, digests=True).collect()
    assert sorted(map(tuple, digests), key=str) == sorted(
        ((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
          hashlib.sha256(text.encode()).hexdigest()) for i, ids, text in expected), key=str)
    assert encode_documents(empty_docs, word_tokenizer).count() == 0
