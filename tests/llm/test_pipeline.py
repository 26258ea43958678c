"""Every stage on made-up documents of which it is known what has to go and what has to stay."""

import random

import corpus_pipeline
from inboxeval.llm import pieces
from inboxeval.llm.queries import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n=80):
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_stages_drop_and_change_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    texts = [_prose(rng) for _ in range(40)]
    item = _prose(rng, 12)
    rows = [(k, t, "en" if k % 3 else None, "a") for k, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "a"), (101, texts[3], None, None), (None, texts[4], "en", "a"), (0, texts[0], "en", "a")]
    rows += [(5, _prose(rng), "en", "a"), (5, _prose(rng), None, "a")]  # other texts with an id that is taken
    rows += [(200, None, "en", "a"), (201, "12 34 !!", "en", "a"), (202, f"{_prose(rng)} {item} {_prose(rng)}", "en", "b")]
    rows += [(300, f"write to someone@mail.example {_prose(rng)}", "en", "a"), (None, _prose(rng), None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("x", item), (None, None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in done.collect()) == sorted([-1, 5, 5, *range(40), 300])
    text = done.where("doc_id = 300").select(pieces.decode(done.pieces, piece_model(), spark)).first()[0]
    assert text.startswith("write to [email] ")


def test_texts_stay_where_no_language_is_known(spark, tmp_path):
    rng = random.Random(9)
    rows = [(k, _prose(rng), None, "a", 9) for k in range(5)] + [(5, "12 34 !!", None, "a", 8), (6, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):  # the second time, "und" is the only language to learn
        docs = corpus_pipeline.keep_languages(spark, docs, str(tmp_path))
        assert sorted((r.doc_id, r.lang) for r in docs.collect()) == [(k, "und") for k in range(5)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
