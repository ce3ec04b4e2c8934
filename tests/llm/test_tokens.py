"""Token operators against the tokenizer library on whole texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm import rans, tokens
from adlens.llm.token_counts import token_counts
from adlens.llm.token_files import id_bytes, read_token_files, token_file_index, write_token_files
from adlens.llm.tokens import BlockPieces, Pieces, read_tokenizer, tokenizer_file

PARTS = ["a", "B", "word", "Don't", "'s", " ", "  ", "\n", " \n ", "\t", "é", "É", "İ", "ß", "Σ", "中", "12", "٣", ".", "!?", "***", "<|endoftext|>",
         "́", " ", " ", "\x1c", "\x85", "😀"]
TEXTS = [None, "", " ", "One two, two.", "One two, two.", "ends here <|endoftext|> not", "x" * 30_000, "wide   gaps \n \n here"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_library_ids(name):
    path = tokenizer_file(name)
    pieces, library = Pieces(read_tokenizer(path), id_bytes), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.sampled_from(PARTS), max_size=20))
    def same(parts):
        text = "".join(parts)
        assert b"".join(pieces.values(text)) == id_bytes(library.encode(text, add_special_tokens=False).ids)

    same()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_blocks_give_the_library_ids(name):
    path = tokenizer_file(name)
    pieces, library = BlockPieces(read_tokenizer(path), id_bytes), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from([*PARTS, "où", "Été,"]), max_size=20).map("".join), min_size=1, max_size=4))
    def same(texts):
        found = list(pieces.text_values(pa.array(texts)))
        assert found == [id_bytes(library.encode(text, add_special_tokens=False).ids) for text in texts]

    same()


def test_a_block_tokenizes_each_word_once(monkeypatch):
    """Marks and line breaks make no new words, and no word is held afterwards."""
    pieces = BlockPieces(read_tokenizer(tokenizer_file("byte_bpe_50k.json")), id_bytes)
    word, made = pieces._word, []
    monkeypatch.setattr(pieces, "_word", lambda w: made.append(w) or word(w))
    texts = ["we saw lanterns, lanterns. and lanterns", "no lanterns!\nNo lanterns"] * 50
    assert list(pieces.text_values(pa.array(texts))) == [id_bytes(pieces.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert made.count(pieces.mark + "lanterns") == 1 and not any("lanterns" in w for w in [*pieces.pieces, *pieces.words])


def _docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)][::-1], "doc_id long, text string, start int")


def test_token_counts(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_counts(_docs(spark), path, limit=5).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 5)
    assert token_counts(_docs(spark).limit(0), path).count() == 0


def test_token_files_round_trip(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    write_token_files(_docs(spark), f"{scratch}/tokens", path)
    read = {r["doc_id"]: r for r in read_token_files(spark, f"{scratch}/tokens").collect()}
    at = 0
    for i, text in enumerate(TEXTS):
        ids = id_bytes([*library.encode(text or "", add_special_tokens=False).ids, 2])
        assert (bytes(read[i]["ids"]), read[i]["start"], read[i]["n_tokens"]) == (ids, at, len(ids) // 4)
        at += len(ids) // 4
    index = token_file_index(_docs(spark), path, f"{scratch}/again").where("doc_id = 3").first()
    assert index["ids_crc32"] == zlib.crc32(bytes(read[3]["ids"]))
    assert token_file_index(_docs(spark).limit(0), path, f"{scratch}/none").count() == 0


def test_rans_blocks():
    rng = np.random.default_rng(0)
    for ids in (np.array([5]), np.full(5000, 9), rng.zipf(1.2, 70_000) % 50_000, np.arange(50_000)):
        table, blocks = rans.encode(ids)
        assert (rans.decode(table, blocks) == ids).all()
    blocks[0]["words"] = b"\0" + blocks[0]["words"][1:]
    blocks[0]["states"] = blocks[0]["states"][::-1]
    with pytest.raises(ValueError):
        rans.decode(table, blocks)


def test_remembered_values_stay_few(monkeypatch):
    """Values still asked for are made once, the others make room."""
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 100)
    made = []
    memory = tokens.Memory(lambda key: made.append(key) or len(key))
    for i in range(1000):
        assert memory[f"new{i}"] == len(f"new{i}") and memory["often"] == 5
        assert len(memory) + len(memory.older) <= 100
    assert made.count("often") == 1


def test_a_word_is_remembered_once():
    """The marks after a word make no second entry of the word's own."""
    pieces = tokens.Pieces(tokens.read_tokenizer(tokens.tokenizer_file("byte_bpe_50k.json")), len)
    text = "we saw lanterns, lanterns. and lanterns"
    assert sum(pieces.values(text)) == len(pieces.tokenizer.encode(text, add_special_tokens=False).ids)
    assert "lanterns" in pieces.pieces and not any("lanterns" in word for word in pieces.words)
