"""The corpus operators on small tables, against plain versions of their rules.

All texts are made up for the tests, personal data included.
"""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlab.llm import (
    byte_bpe, components, exact_dedup, line_dedup, packing, personal_data, quality_classifier, repetition_rules, shingle_join,
    toxicity,
)

SCHEMA = "doc_id long, text string, row string, lines_removed string, sequence_id string"
WORDS = "stone river light cloud paper glass winter garden silver music door train letter bread horse".split()


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    found = {i: "\n".join(" ".join(draw.choices(WORDS, k=9)) for _ in range(draw.randint(1, 9))) for i in range(40)}
    found |= {40: found[3], 41: found[3].replace("stone", "Stone "), 42: found[5] + " end", 43: found[6] + "\n" + found[7],
              44: None, 45: "", 46: " \t\n", 47: "Größe 漢字 ́ don't", 48: "a " * 3000, 49: found[9][7:]}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, one row twice, one without an identifier, and columns whose names
    the operators use themselves."""
    rows = [(i, text, "x", "y", None) for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[8], (None, "no name here", None, None, None)], SCHEMA).repartition(3)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect() if row["doc_id"] is not None}


def squeezed(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")


def test_exact_duplicates(docs, texts):
    found = by_id(exact_dedup.exact_duplicates(docs, run_parts=2))
    for i, text in texts.items():
        same = [j for j in texts if squeezed(texts[j]) == squeezed(text)]
        best = min(same, key=lambda j: (-len(texts[j] or ""), j))
        size = len(same) + (8 in same)  # one row is there twice
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (best, size, best == i)


def test_repeated_lines(docs, texts):
    found = by_id(line_dedup.remove_repeated_lines(docs))
    seen = set()
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        windows = [tuple(line.strip() for line in lines[k:k + 3]) for k in range(len(lines) - 2)]
        gone = set()
        for k, window in enumerate(windows):
            if any(window) and window in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(window)
        left = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        assert (found[i].text or "", found[i].lines_removed, found[i].row) == (left, len(gone), "x")


def test_shingles_with_half_a_key_in_common_all_count():
    """Two sets share three shingles, two of which have the same half of their key; one
    set is listed by a second batch again."""
    def entry(keys, owners):
        names, times = zip(*((name, owners.count(name)) for name in dict.fromkeys(owners)))
        return {"keys": np.array(keys, "u4").tobytes(), "names": np.array(names, "i8").tobytes(),
                "sizes": np.array([8] * len(names), "i4").tobytes(), "times": np.array(times, "i4").tobytes()}
    found = shingle_join._meetings(pd.DataFrame([entry([7, 7, 9, 7, 7, 9], [1, 1, 1, 2, 2, 2]), entry([7, 7, 9], [2, 2, 2])]))
    assert found[["leader", "name", "times"]].values.tolist() == [[1, 2, 3]]


def test_most_common_shingles_are_chosen_by_count(spark):
    """Names are counted 1, 2 or 3 times, 1,000 each; negative ones sort last, as they are unsigned."""
    counted = spark.range(-1500, 1500).select(F.col("id").alias("name"), (F.pmod("id", F.lit(3)) + 1).alias("n"))
    found = shingle_join._most_common(counted, 1500)
    times = (found.view("i8") % 3 + 1).tolist()
    assert times.count(3) == 1000 and 400 < times.count(2) < 600 and times.count(1) == 0
    assert (found[1:] > found[:-1]).all() and len(shingle_join._most_common(counted, 3000)) == 3000
    assert len(shingle_join._most_common(counted.limit(0), 10)) == 0


def test_marks_keep_every_chosen_text(spark):
    texts = spark.range(3000).select(F.struct("id").alias("doc"))
    chosen = texts.filter("doc.id % 3 = 0")
    kept = shingle_join._marked(texts, chosen)
    assert chosen.join(kept, "doc", "left_anti").isEmpty() and kept.count() < 1010


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(shingle_join.near_duplicate_components(docs))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    kept = [row.doc_id for row in shingle_join.keep_one_of_each_group(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values())) and kept.count(None) == 1


def test_comparisons_reuse_answers():
    draw = random.Random(1)
    base = np.arange(400, dtype="u8")
    sets = [np.sort(np.array(draw.sample(base.tolist(), 390), "u8")) for _ in range(60)]
    component, compared = shingle_join.linked_sets(np.arange(60), sets)
    assert set(component) == {0} and compared.sum() == 1


def test_byte_tokens(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_rank_file(path)
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        text = "no name here" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_packed_sequences(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(packing.token_pieces(docs, packing.read_tokenizer(path), sequence_tokens=256), 256).collect()
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (sequence, offset, length), (following, start, _) in zip(places, places[1:]):
        assert start == (offset + length if sequence == following else 0) and offset + length <= 256
    assert len({p.sequence_id for p in pieces}) == -(-sum(p.length for p in pieces) // 256)
    for i, text in texts.items():
        own = {p.piece: np.frombuffer(p.ids, "<u4").tolist() for p in pieces if p.doc_id == i}
        assert sum((own[k] for k in sorted(own)), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_repetition(docs, texts):
    found = by_id(repetition_rules.repetition_verdicts(docs))
    for i, text in texts.items():
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(covered))
    assert not found[48].kept and not found[44].kept


def test_one_long_passage_is_enough(spark):
    """Two passages of 18 words, alike, in 100 cover 36% of the text; two of 15 words pass."""
    words = [f"w{i}" for i in range(100)]
    rows = [(n, " ".join(words[:100 - n] + words[:n])) for n in (15, 18)]
    found = by_id(repetition_rules.repetition_verdicts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[15].kept, found[18].kept) == (True, False)
    assert not found[18].base_failed and found[18].passage_words == 36


def test_personal_data(spark):
    text = "Call +1 (887) 555-0123 or 887 555 0123, mail jo.81@example.org; 10.0.0.256 and 10.0.0.7, card 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "nothing 12")], "doc_id long, text string")
    weights = personal_data.fit_field(rows)
    found = by_id(personal_data.find_personal_data(rows, weights))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    masked = by_id(personal_data.mask_personal_data(rows, weights))
    assert masked[1].text == "Call [PHONE] or [PHONE], mail [EMAIL]; 10.0.0.256 and [IP], card [CARD]."
    assert (found[2].spans, masked[2].text, masked[3].text) == ("", None, "nothing 12")


def test_toxic_and_poor_texts_are_told_apart(spark):
    draw, rows = random.Random(2), []
    for i in range(400):
        words = draw.choices(WORDS, k=60)
        toxic, poor = int(i % 4 == 0), int(i % 5 == 0)
        if toxic:
            words[20:24] = draw.choices(["dreadful", "wretched"], k=4)
        rows.append((i, " ".join(word + "##" * poor for word in words), toxic, 1 - poor))
    table = spark.createDataFrame([*rows, (400, None, None, None)], "doc_id long, text string, toxic int, quality int")
    train, held_out = table.filter("doc_id % 3 > 0"), table.filter("doc_id % 3 = 0 and text is not null")
    labels = train.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(toxicity.training_sample(train, labels))
    scored = toxicity.score_toxicity(held_out, model).join(table, "doc_id").collect()
    assert all((row.score >= 0.5) == row.toxic for row in scored)
    rules = quality_classifier.fit_rules(quality_classifier.text_statistics(train).join(train.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    judged = quality_classifier.text_statistics(held_out).select("doc_id", rules.probability().alias("score")).join(table, "doc_id")
    assert all((row.score >= 0.5) == row.quality for row in judged.collect())


def test_segments_are_maximal():
    scores = np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def plain_segments(scores):
    """Maximal segments by their definition: the best one, then those left and right."""
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    best = max(((sums[j] - sums[i], i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    start, end = -best[2], best[3]
    after = [(a + end, b + end, total) for a, b, total in plain_segments(scores[end:])]
    return [*plain_segments(scores[:start]), (start, end, best[0]), *after]


def test_segments_agree_with_their_definition():
    draw = np.random.default_rng(8)
    for _ in range(60):
        scores = draw.normal(-0.1, 1, draw.integers(0, 40))
        found, expected = toxicity.maximal_segments(scores), plain_segments(scores)
        assert [one[:2] for one in found] == [one[:2] for one in expected]
        assert np.allclose([one[2] for one in found], [one[2] for one in expected])


def test_long_texts_are_scanned_in_linear_time():
    # Falling sums leave every segment open to the end.
    scores = np.tile([1.0, -1.5], 500_000)
    start = time.perf_counter()
    assert len(toxicity.maximal_segments(scores)) == 500_000
    assert len(toxicity.maximal_segments(scores[::-1])) == 500_000
    assert len(toxicity.maximal_segments(np.append(np.tile([1.0, -0.5], 500_000), 3.0))) == 1
    assert time.perf_counter() - start < 30


def test_pairs_around_a_common_leader_are_compared_once(spark):
    # 1 leads 2, 3 and 4; 5 and 6 only meet 2 and each other.
    pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3), (3, 4), (2, 5), (5, 6)]
    around = spark.createDataFrame([(*pair, False) for pair in pairs], "leader long, name long, large_block boolean")
    got = {tuple(r) for r in shingle_join._without_covered(around).collect()}
    assert got == {(1, 2), (1, 3), (1, 4), (2, 5), (5, 6)}


def test_large_blocks_stay_together(spark):
    # 1 has all sets of the block of 2, but not 9 from the block of 3.
    blocks = [(1, 2), (1, 3), (1, 4), (1, 5), (2, 4), (2, 5), (3, 4), (3, 9)]
    around = spark.createDataFrame([(*pair, True) for pair in blocks], "leader long, name long, large_block boolean")
    got = {tuple(r) for r in shingle_join._without_covered(around).collect()}
    assert got == {(1, 2), (1, 3), (1, 4), (1, 5), (3, 4), (3, 9)}


def groups_by_comparing_all(texts):
    """The smallest key that links reach, for each of ``texts``."""
    sets = {i: shingle_join.shingle_set(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            common = len(np.intersect1d(sets[a], sets[b], True)) if a < b and group[a] != group[b] else 0
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def chains_of_copies(seed, n):
    """Made-up texts of shared passages, many of them edited copies of others."""
    draw = random.Random(seed)
    passages = [[f"{draw.choice(WORDS)}{draw.randrange(99)}" for _ in range(25)] for _ in range(6)]
    found = []
    for _ in range(n):
        if found and draw.random() < 0.8:
            words = list(draw.choice(found))
            for _ in range(draw.randint(1, 3)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        else:
            words = sum(draw.sample(passages, 4), [])
        found.append(words)
    return {i: " ".join(words) for i, words in enumerate(found)}


def test_links_in_overlapping_large_blocks(spark):
    texts = chains_of_copies(5, 250)
    found = by_id(shingle_join.near_duplicate_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: row.component_id for i, row in found.items()} == groups_by_comparing_all(texts)


def test_no_task_compares_all_sets_of_a_leader(spark, monkeypatch):
    texts = chains_of_copies(5, 120)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 4000)
    gathered, verify = spark.sparkContext.accumulator(0), shingle_join._verify

    def watched(group):
        gathered.add(int(len(group) > 65))
        return verify(group)

    monkeypatch.setattr(shingle_join, "_verify", watched)
    found = by_id(shingle_join.near_duplicate_components(frame))
    assert {i: row.component_id for i, row in found.items()} == groups_by_comparing_all(texts)
    assert gathered.value == 0


def test_components_take_few_jobs(spark):
    """Stars that share leaves, a long chain in random order and a link of a node with itself.
    Each job takes some of the driver's memory, so their number is bounded too."""
    draw = random.Random(5)
    nodes = draw.sample(range(-10**15, 10**15), 900)
    links = [(draw.choice(nodes[:600]), nodes[i % 37]) for i in range(700)] + list(zip(nodes[600:], nodes[601:])) + [(7, 7)]
    root = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {node: low if old == high else old for node, old in root.items()}
    context = spark.sparkContext
    context.setJobGroup("components", "few jobs")
    try:
        found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("components"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    assert sorted((row.node, row.root) for row in found) == sorted(root.items())
    assert jobs <= 45
