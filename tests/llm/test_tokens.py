import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clearance.llm import power_packing
from clearance.llm.power_packing import binary_lengths, pack_by_powers
from clearance.llm.queries import vocabulary_path
from clearance.llm.token_counts import count_tokens
from clearance.llm.word_pieces import Memory


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(text):
    return _library().encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(odd_docs):
    want = sorted((len((r.text or "").encode()), len(_ids(r.text))) for r in odd_docs.collect())
    assert sorted((r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, vocabulary_path()).collect()) == want


def test_packing_is_an_exact_round_trip(odd_docs):
    unique = odd_docs.where("doc_id < 9")
    pieces = pack_by_powers(unique, vocabulary_path(), longest=64).orderBy("id", "start").collect()
    joined = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 64 and p.length & (p.length - 1) == 0
        assert p.start == len(joined.setdefault(p.id, []))
        joined[p.id] += ids
    assert joined == {r.doc_id: [*_ids(r.text), 1] for r in unique.collect()}
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_binary_lengths():
    assert binary_lengths(21, 8) == [8, 8, 4, 1]
    assert binary_lengths(1, 8) == [1]


def test_empty_table(make_docs):
    assert count_tokens(make_docs([]), vocabulary_path()).count() == 0
    assert pack_by_powers(make_docs([]), vocabulary_path()).count() == 0


def test_packing_takes_all_white_space_apart(make_docs):
    # made-up texts: white space of every kind, at both ends too
    texts = ["  two  words ", "a\tb\nc\rd\x0be\x0cf", "a\x1cb\x85c d　e", "\n", " x", None]
    docs = make_docs([(i, text, "en", "a") for i, text in enumerate(texts)])
    found = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in pack_by_powers(docs, vocabulary_path(), longest=1).where("start = 0").collect()}
    assert found == {i: [*_ids(text), 1][:1] for i, text in enumerate(texts)}
    assert {r.id: r.doc_tokens for r in pack_by_powers(docs, vocabulary_path()).collect()} == {i: len(_ids(text)) + 1 for i, text in enumerate(texts)}


def test_packing_leaves_no_words_in_the_memory_of_python_workers(spark, odd_docs):
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    pack_by_powers(odd_docs, vocabulary_path()).collect()

    def remembered(_):
        encoder = power_packing._encoder(vocabulary)
        yield len(encoder.chunks) + len(encoder.pieces)

    assert spark.sparkContext.parallelize(range(8), 8).mapPartitions(remembered).sum() == 0


def test_new_words_are_learned_without_a_walk_through_all_others():
    class Unwalked(Memory):
        def __iter__(self):
            raise AssertionError("every entry was visited")

    memory = Unwalked(lambda words: map(len, words))
    assert memory.of(["a", "to"]) == [1, 2]
    assert memory.of(["to", "the", "a"]) == [2, 3, 1]


def test_pieces_are_those_of_the_library():
    # made-up texts: endings with apostrophes, signs that may begin a special token, letters of several scripts
    parts = """a B É ß × ÷ ' 's 'S 're 'RE 'll 'l 've 't 'd 'm st 1 23 _ <| <|endoftext|> <|ENDOFTEXT|> | < > 日本 é İ ΑΣ ! ... ÿ Þ 😀 ª ½""".split()
    parts += [" ", "  ", "\n", "\x1c", "\x85", "\u00a0", "\x00"]
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 12))) for _ in range(3000)]
    with open(vocabulary_path(), encoding="utf-8") as file:
        encoder = power_packing.ChunkEncoder(file.read())
    library = _library()
    want = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))] == want


def test_every_piece_is_looked_up_once():
    with open(vocabulary_path(), encoding="utf-8") as file:
        encoder = power_packing.ChunkEncoder(file.read())
    list(encoder.encode(pa.array(["Bread, bread; (bread) BREAD!"])))
    assert sorted(encoder.pieces) == ["!", "(", ")", ",", ";", "bread"] and not encoder.chunks
