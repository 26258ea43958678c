"""Piece ids against the model's own library, and exact round trips."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from inboxeval.llm import pieces
from inboxeval.llm.queries import PIECE_MODEL, piece_model

TEXTS = [None, "", " ", "  two  spaces ", "Hello, wörld!\n\tnew line", "日本語 🙂 \x00", "a" * 3000, "the the of", "x1y2" * 500]


def test_ids_equal_the_library_and_decode_exactly(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ids = docs.select("doc_id", pieces.encode(F.col("text"), piece_model(), spark).alias("ids"))
    rows = ids.select("doc_id", "ids", pieces.decode(F.col("ids"), piece_model(), spark).alias("back")).collect()
    assert all(r.ids == library.encode(TEXTS[r.doc_id] or "") and r.back == (TEXTS[r.doc_id] or "") for r in rows)


def test_checked_ids_are_the_ids_and_tell_which_texts_come_back(spark):
    texts = [*TEXTS, "the model's own space mark \u2581 reads as a space"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", pieces.encode(F.col("text"), piece_model(), spark).alias("ids"),
                       pieces.encode_checked(F.col("text"), piece_model(), spark).alias("found")).collect()
    assert all(r.ids == r.found.pieces and r.found.exact == (r.doc_id < len(TEXTS)) for r in rows)


def unigram_model():
    """A small unigram model made up for the test: its scores make the best path differ from the longest match."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = pieces.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = True
    special = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256))]
    words = {"\u2581": -3.1, "a": -4.3, "b": -4.7, "c": -5.9, "ab": -5.2, "bc": -4.4, "abc": -9.9, "\u2581a": -5.6,
             "\u2581ab": -6.3, "ca": -7.7, "cab": -8.05, "\u2581\u2581": -7.15, "\u00f6": -6.6, "b\u00f6": -7.25}
    for piece, kind in special:
        proto.pieces.add(piece=piece, score=0.0, type=kind)
    for piece, score in words.items():
        proto.pieces.add(piece=piece, score=score, type=1)
    return proto


def test_unigram_paths_equal_the_library(spark):
    proto = unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(5)
    texts = [None, "", " ", "abc", "abcab  cab", "x\u00f6b\u00f6 \u65e5", "abc" * 400,
             *("".join(rng.choices("aabbcc \u00f6", k=rng.randrange(1, 90))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.encode_checked(F.col("text"), pieces.PieceModel.from_proto(proto), spark)
    rows = docs.select("doc_id", found.alias("found")).collect()
    assert [r for r in rows if r.found.pieces != library.encode(texts[r.doc_id] or "") or not r.found.exact] == []
