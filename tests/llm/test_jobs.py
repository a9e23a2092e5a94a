"""The corpus jobs and the whole pipeline over a small folder of tables, with null, empty
and repeated texts.  All texts are made up for the tests, personal data included."""

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnlab.llm import queries

WORDS = "stone river light cloud paper glass winter garden silver music door train letter bread horse".split()
PERSONAL = "Write to jo.81@example.org or call +1 (887) 555-0123 from 10.0.0.7."


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    # Every fourth text is toxic, and every fifth is of poor quality.
    found = {}
    for i in range(240):
        words = [f"{draw.choice(WORDS)}{draw.randrange(40)}" for _ in range(70)]
        if i % 4 == 0:
            words[20:24] = draw.choices(["dreadful", "wretched"], k=4)
        found[i] = " ".join(word + "##" * (i % 5 == 0) for word in words)
    found |= {240: found[3], 241: found[7] + " end", 242: None, 243: "", 244: " \n\t", 245: found[9] + "\n" + PERSONAL,
              246: "\n".join(found[i] for i in (1, 2, 3)), 247: "\n".join(found[i] for i in (1, 2, 3, 6)), 248: found[11].upper()}
    return found


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, None if i % 9 == 0 else "en", f"s{i % 3}", None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_digests_of_tokens(spark, tables, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    pieces = by_id(queries.packed_sequences(spark, tables))
    round_trip = by_id(queries.byte_token_round_trip(spark, tables))
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (pieces[i].length, pieces[i].ids_crc32) == (len(ids), crc32(np.array(ids, "<u4").tobytes()))
        assert round_trip[i].decoded_sha256 == digest(text or "")


@pytest.mark.parametrize("job,folds,left_out,kind", [
    (queries.toxic_documents, 4, 2, lambda i: i % 4 == 0), (queries.quality_scores, 5, 0, lambda i: i % 5 > 0)], ids=["toxic", "quality"])
def test_held_out_documents_are_told_apart(spark, tables, texts, job, folds, left_out, kind):
    rows = by_id(job(spark, tables))
    assert set(rows) == set(texts)
    for i, row in rows.items():
        assert row.held_out == (crc32(str(i).encode()) % folds == left_out)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [i for i in range(240) if rows[i].held_out]
    assert sum(rows[i].predicted == kind(i) for i in held_out) >= 0.95 * len(held_out)


def test_pipeline(spark, tables, texts):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {p.doc_id for p in pieces}
    clean = {i for i in range(240) if i % 4}
    # Toxic texts go, and of near duplicates the first stays.
    assert not {i for i in range(240) if i % 4 == 0} & kept and not {240, 241, 248} & kept
    assert clean <= kept and 245 not in kept
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(offset + length <= 4096 for _, offset, length in places)


def test_each_stage_takes_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("doc_id > 239")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        assert stage(spark, docs.limit(0), tables).isEmpty(), name
        assert out.filter("doc_id = 246").count() == 1, name
