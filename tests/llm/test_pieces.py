import hashlib
import os

import sentencepiece

from mallpulse.llm.pieces import corpus_pieces, decode, encode, model_path

ODD = [None, "", " ", "  ", "a", " a", "a  b   c ", "\n\n\t x\r\n", "\x00\x07", "\U0001f600é漢字 ß", "aaaaaaaaaaaaaaaaaaaaaaaa",
       "a" * 3000, "<s> </s> <unk> <0x0A>", "don't U.S.A. 12345 3.14", "http://x.y/z?a=b&c=d", "é‍", " " * 50 + "x"]


def test_same_pieces_as_the_library_and_exact_round_trip(spark, rows, sf001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path(os.environ["TOKENIZER_DIR"]))
    coded = encode(rows(texts, pieces=texts), model_path())
    for r in coded.collect():
        assert r.pieces == library.encode(texts[r.doc_id] or "", num_threads=1), texts[r.doc_id]
    assert {r.doc_id: r.text for r in decode(coded, model_path()).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_every_text_of_a_corpus_is_decoded(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pieces(spark, sf001).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_empty_table(rows):
    assert encode(rows([]), model_path()).collect() == []
