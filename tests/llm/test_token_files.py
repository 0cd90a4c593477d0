"""Token-id files: exact round trips, and ids equal to the tokenizer's own."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subflow.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPLIT_BY_SPACE = open(FILE, encoding="utf-8").read()
ODD = ["", " ", "\n\n", "it's  IT'S\tx,y. Ab,", "<|endoftext|> a<|ENDOFTEXT|>", "\x1c\x85   x", "é ́a İ İ", "1,234.5 !!.", "한국어. 中文,", "a" * 3000]


@pytest.mark.parametrize("ids", [[], [0], [7] * 256, list(range(257)), [2**32 - 1, 0, 5] * 300, [1] * 255 + [10**9]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    starts, data = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(data, starts, len(ids)) == ids).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50), max_size=700))
def test_any_ids_round_trip(ids):
    content = token_files.encode_file(1, 2, [5, None], [np.array(ids, "<u4").tobytes(), b""])
    partition, number, doc_ids, lengths, found = token_files.decode_file(content + b"\n")
    assert (partition, number, doc_ids, list(lengths), list(found)) == (1, 2, [5, None], [len(ids), 0], ids)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aBéİ'.,; \n\t1ß́<|>sS") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_words_encode_like_the_whole_text(text):
    words = token_files.word_table(SPLIT_BY_SPACE)
    assert words.by_word and words.encode(text) == words.ids(text)


def test_large_files_are_packed_in_parts():
    ids = np.random.default_rng(1).integers(0, 49_000, 1 << 20).astype("<u4")
    tracemalloc.start()
    starts, data = token_files.encode_blocks(ids)
    found = token_files.decode_blocks(data, starts, len(ids))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == ids).all()
    assert peak < 6 * ids.nbytes


def test_forms_of_a_word_take_no_room():
    words = token_files.Words(SPLIT_BY_SPACE)
    words.clear()
    assert words.encode("River river, River. river") == words.ids("River river, River. river")
    assert sorted(words) == [",", ".", "river"]


def test_capitals_and_punctuation_take_no_room():
    words = token_files.Words(SPLIT_BY_SPACE)
    words.clear()
    text = "river$$$ RIVER!! (River) Über über.$$$ ΟΔΟΣ, οδοσ"
    assert words.encode(text) == words.ids(text)
    assert sorted(words) == ["!!", "$$$", "(River)", ",", ".$$$", "river", "über", "οδοσ"]


@pytest.mark.parametrize("text", ["a\u0958, b", "a\u0958$$$", "\ufb2a.", "İ, İ!", "J̌, ǰ!"])
def test_letters_that_end_in_a_mark_join_punctuation(text):
    words = token_files.Words(SPLIT_BY_SPACE)
    assert words.encode(text) == words.ids(text)


def test_words_beyond_the_table_are_encoded_once_for_many_texts(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 0)
    words = token_files.Words(SPLIT_BY_SPACE)
    texts = ["river bank river", "", "bank\nriver"] * 50
    expected, encoded, model_ids = [words.ids(text) for text in texts], [], words.model_ids
    monkeypatch.setattr(words, "model_ids", lambda word: encoded.append(word) or model_ids(word))
    assert words.encode_texts(pa.array(texts)) == expected
    assert sorted(encoded) == ["bank", "river"]


def test_parts_hold_all_texts_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "PART_BYTES", 10)
    texts = ["", "abc", "a" * 35, "", "defgh", "ijklmn", "", "é"]
    parts = [part.to_pylist() for part in token_files.in_parts(pa.array(["before", *texts])[1:])]
    assert sum(parts, []) == texts and len(parts) > 2
    assert not list(token_files.in_parts(pa.array([], pa.string())))


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    rows = [(i * 7 % 101 - 20, t) for i, t in enumerate(ODD * 8)] + [(None, None), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, FILE, 1)
    found = token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(FILE)
    start = 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(found) == len(expected)
    for row, (doc_id, text) in zip(found, expected, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), FILE, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_tokenizer_that_joins_spaces_encodes_whole_texts():
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    words = token_files.Words(text)
    assert not words.by_word and words.encode("To be  or") == words.ids("To be  or")
