"""Exact similarity join of documents on their sets of word shingles.

Two texts link when their sets' Jaccard similarity reaches the threshold.  Sets
are ordered with common shingles last, so linked sets share a shingle among their
first ones.  An index lists the sets by those shingles.  Each list is cut into
blocks by size, and no link goes from one block to the next.  Two sets that only
meet in small blocks must meet in many of them, or they can't link.  What is left
is gathered around the leader of each block or pair, and compared in an order that
reuses answers: how far sets are from one already compared with all bounds how far
they are from each other, so few sets need a comparison of their own.  A leader with
many sets has them in parts, each compared in a task of its own; then single sets are
sent to all parts to find the links between those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from churnlab.llm.common import document_key, materialize, packed_text, whole_text
from churnlab.llm.components import connected_components

SHINGLE_WORDS = 5

#: Texts link from this similarity on, in hundredths.
LEAST_SIMILARITY = 75

#: Shingles that this many texts of one batch share are counted as common, and so
#: many of the most common ones go last in the order.  The order changes the work,
#: never the result.
COMMON_IN_BATCH, COMMON_SHINGLES = 2, 500_000

#: Blocks of up to so many sets count how often each two of them meet.
SMALL_BLOCK = 8

#: Shingles of the sets around one leader that are compared in one task.
PART_SHINGLES = 1 << 18

#: Distances are rounded down to such steps where only their bounds matter.
DISTANCE_STEPS = 20

#: Marks (a power of two) that tell most texts without a possible link from the rest
#: before texts are shuffled.
TEXT_MARKS = 1 << 26

#: Hashes of words that a worker remembers.
MEMO_ENTRIES = 500_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "u8")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 40:
            self[word] = value
        return value


_HASHES = _WordHashes()


def shingle_set(text: str) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(_HASHES.__getitem__, words), "u8", len(words))
    size = min(len(words), SHINGLE_WORDS)
    n = len(words) - size + 1
    total = np.full(n, size, "u8")
    for i in range(size):
        total += (hashes[i:i + n] ^ (hashes[i:i + n] >> np.uint64(29))) * _MIX[i]
    total ^= total >> np.uint64(32)
    total *= _MIX[0]
    total ^= total >> np.uint64(29)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def _digest(shingles: np.ndarray) -> int:
    """A set's name: a signed 64-bit hash of all its members."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype("i8"))


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each document (its set's size and name), and one for each shingle
    that is common in a batch (``size`` is null, ``name`` is the shingle)."""
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame({"doc": batch["doc"], "size": pd.array([len(s) for s in sets], "Int64"),
                            "name": [_digest(s) for s in sets], "n": 1})
        found = np.sort(np.concatenate(sets))
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.empty(0, "i8")
        counts = np.diff(np.append(starts, len(found)))
        common = counts >= COMMON_IN_BATCH
        yield pd.DataFrame({"doc": None, "size": pd.array([None] * int(common.sum()), "Int64"),
                            "name": found[starts[common]].view("i8"), "n": counts[common]})


def _most_common(counted: DataFrame, most: int) -> np.ndarray:
    """About ``most`` of the shingles (``name``) with the highest counts (``n``), sorted.
    Of those with the lowest count that still has room, a hash chooses.  The driver gets
    them packed, and never sorts or unpacks rows of its own."""
    counted, chosen = materialize(counted), F.lit(True)
    for n, shingles in sorted(map(tuple, counted.groupBy("n").count().collect()), reverse=True):
        if shingles > most:
            chosen = (F.col("n") > n) | ((F.col("n") == n) & (F.pmod(F.xxhash64("name"), F.lit(shingles)) < most))
            break
        most -= shingles

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"names": [batch["name"].to_numpy("i8").tobytes()]})

    packed = counted.filter(chosen).select("name").mapInPandas(pack, "names binary").collect()
    return np.sort(np.frombuffer(b"".join(row.names for row in packed), "u8"))


def _first_shingles(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Those shingles of a set of which any linked set has one."""
    size = len(shingles)
    first = size - -(-size * LEAST_SIMILARITY // 100) + 1
    if len(common):
        place = np.searchsorted(common, shingles)
        last = common[np.minimum(place, len(common) - 1)] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:first]


def size_blocks(key: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The number of each entry's block; entries are sorted by key and size, and
    sizes in neighbouring blocks of a key are too far apart for a link."""
    apart = (key[1:] != key[:-1]) | (size[:-1] * 100 < size[1:] * LEAST_SIMILARITY)
    return np.concatenate(([0], np.cumsum(apart)))


def _meetings(entries: pd.DataFrame) -> pd.DataFrame:
    """For the index entries of a range of shingles: how often each two sets (``leader``
    and ``name``, with their sizes) meet in small blocks; and each set of a larger
    block with the block's leader, where ``times`` is null."""
    key, name, size, times = (np.frombuffer(b"".join(entries[c]), kind)
                              for c, kind in (("keys", "u4"), ("names", "i8"), ("sizes", "i4"), ("times", "i4")))
    batch = np.repeat(np.arange(len(entries)), entries["keys"].map(len) // 4)
    name, size = np.repeat(name, times), np.repeat(size, times)
    order = np.lexsort((batch, name, size, key))
    key, name, size, batch = key[order], name[order], size[order].astype("i8"), batch[order]
    fresh = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))[:len(key)])
    # Several shingles of a set can share half a key; copies of the set in other batches
    # only repeat them.
    first_batch = np.repeat(batch[fresh], np.diff(np.append(fresh, len(key))))
    shingles = np.add.reduceat((batch == first_batch).astype("i8"), fresh) if len(fresh) else fresh
    key, name, size = key[fresh], name[fresh], size[fresh]
    block = size_blocks(key, size)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    count = np.diff(np.append(starts, len(block)))[block]
    leader = np.minimum.reduceat(name, starts)[block]
    large = count > SMALL_BLOCK
    found = [pd.DataFrame({"leader": leader[large], "name": name[large]}).drop_duplicates()]
    pairs = []
    for apart in range(1, SMALL_BLOCK):
        one = np.flatnonzero((block[apart:] == block[:-apart]) & ~large[apart:])
        other = one + apart
        swap = name[one] > name[other]
        one, other = np.where(swap, other, one), np.where(swap, one, other)
        pairs.append(pd.DataFrame({"leader": name[one], "name": name[other], "size1": size[one], "size2": size[other],
                                   "times": np.minimum(shingles[one], shingles[other])}))
    found.append(pd.concat(pairs).groupby(["leader", "name", "size1", "size2"])["times"].sum().reset_index())
    return pd.concat(found)[["leader", "name", "size1", "size2", "times"]].astype(
        {"size1": "Int64", "size2": "Int64", "times": "Int64"})


def _marked(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc`` isn't in ``chosen``.  The marks are
    bitmaps of 4 KB; all together they take 8 MB, whatever the number of texts."""
    place = F.xxhash64("doc").bitwiseAND(F.lit(TEXT_MARKS - 1))
    marks = (chosen.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("row"))
             .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit((1 << 15) - 1))).alias("marks")))
    byte = F.conv(F.hex(F.substring(F.col("marks"), (F.shiftright("place", 3).bitwiseAND(F.lit(4095)) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, F.col("place").bitwiseAND(F.lit(7)).cast("int")) == 1
    return (texts.withColumn("place", place).withColumn("row", F.shiftright("place", 15)).join(F.broadcast(marks), "row")
            .filter(marked).drop("place", "row", "marks"))


def _without_covered(around: DataFrame) -> DataFrame:
    """``around`` without what is compared again around a common leader which has no
    leader itself.  Such a leader keeps all of its sets.  A pair from small blocks
    goes if both its sets are there.  The sets of a leader's large blocks
    (``large_block``) are also compared with each other, so they only go together, if
    one such leader has them all."""
    around = around.filter("leader != name")
    led = around.select(F.col("name").alias("leader")).distinct()
    top = materialize(around.join(led, "leader", "left_anti").select("leader", "name"))
    tops = materialize(top.groupBy("name").agg(F.collect_set("leader").alias("tops")))
    rest = materialize(around.join(led, "leader", "left_semi").join(tops.hint("merge"), "name", "left")
                       .join(tops.select(F.col("name").alias("leader"), F.col("tops").alias("leader_tops")), "leader", "left")
                       .select("leader", "name", "large_block",
                               F.coalesce(F.array_intersect("tops", "leader_tops"), F.array().cast("array<long>")).alias("common")))
    pairs, blocks = rest.filter("not large_block and size(common) = 0"), rest.filter("large_block")
    covered = (blocks.select("leader", F.explode("common").alias("top")).groupBy("leader", "top").agg(F.count("*").alias("n"))
               .join(blocks.groupBy("leader").agg(F.count("*").alias("n")), ["leader", "n"]).select("leader").distinct())
    return materialize(top.unionByName(pairs.select("leader", "name"))
                       .unionByName(blocks.join(covered, "leader", "left_anti").select("leader", "name")))


def _can_link() -> Column:
    """Whether two sets met often enough.  Behind the first shingles of a set lie at
    most ``rest`` that it can share besides those met."""
    def rest(size: str) -> Column:
        return F.ceil(F.col(size) * LEAST_SIMILARITY / 100) - 1

    needed = (F.col("size1") + F.col("size2")) * LEAST_SIMILARITY / (100 + LEAST_SIMILARITY)
    return F.col("times") + F.greatest(rest("size1"), rest("size2")) >= needed


def linked_sets(names: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which links among them connect: for each set the
    index of its component's first set, and the number of comparisons made by
    each set with all others (0 or 1)."""
    sizes = np.array([len(s) for s in sets], "i8")
    members, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    component, compared, distances = np.arange(len(sets)), np.zeros(len(sets), "i8"), []

    def compare(one: int) -> None:
        marked = np.zeros(len(members), "i4")
        marked[flat[starts[one]:starts[one + 1]]] = 1
        common = np.add.reduceat(marked[flat], starts[:-1]).astype("i8")
        union = sizes + sizes[one] - common
        near = common * 100 >= union * LEAST_SIMILARITY
        component[np.isin(component, component[near])] = component[near].min()
        distances.append(1 - common / union)
        compared[one] = 1

    compare(0)
    while True:
        # A link between components has an end outside the largest one.
        counts = np.bincount(component)
        waiting = np.flatnonzero((component != counts.argmax()) & (compared == 0))
        known = np.array(distances[-8:])
        for one in waiting:
            # Distances obey the triangle inequality.
            apart = np.abs(known - known[:, one, None]).max(0)
            near_size = np.minimum(sizes, sizes[one]) * 100 >= np.maximum(sizes, sizes[one]) * LEAST_SIMILARITY
            if ((apart <= 1 - LEAST_SIMILARITY / 100 + 1e-9) & near_size & (component != component[one])).any():
                compare(one)
                break
            compared[one] = 2
        else:
            return component, compared % 2


def _unpacked(texts: pd.Series) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [shingle_set(unpack(text).decode()) for text in texts]


def _verify(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates("name").sort_values("name", ignore_index=True)
    names = group["name"].to_numpy()
    component, _ = linked_sets(names, _unpacked(group["packed"]))
    linked = component != np.arange(len(names))
    return pd.DataFrame({"a": names[linked], "b": names[component[linked]]})


def _compare_chosen(group: pd.DataFrame) -> pd.DataFrame:
    """Links of the ``chosen`` sets with a part's other sets, as pairs of roots; and
    how far each set is from the last chosen one, in steps."""
    chosen, group = group[group["chosen"]], group[~group["chosen"]]
    if not len(chosen) or not len(group):
        return pd.DataFrame({"leader": [], "a": [], "b": [], "step": []}).astype("i8")
    sets = _unpacked(group["packed"])
    sizes = np.array([len(s) for s in sets], "i8")
    members, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    root, links = group["root"].to_numpy(), set()
    for own_root, one in zip(chosen["root"], _unpacked(chosen["packed"])):
        common = np.add.reduceat(np.isin(members, one, assume_unique=True)[flat].astype("i8"), starts)
        union = sizes + len(one) - common
        near = (common * 100 >= union * LEAST_SIMILARITY) & (root != own_root)
        links.update((own_root, other) for other in np.unique(root[near]).tolist())
    leader = group["leader"].iloc[0]
    return pd.concat([
        pd.DataFrame([(leader, a, b, None) for a, b in links], columns=["leader", "a", "b", "step"]).astype({"step": "Int64"}),
        pd.DataFrame({"leader": leader, "a": group["name"], "b": chosen["name"].iloc[-1],
                      "step": pd.array((union - common) * DISTANCE_STEPS // union, "Int64")})])


def _links_between_parts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Links that connect what links between the parts of a leader's sets connect, given
    the ``links`` within parts.  ``sets`` has ``leader``, ``part``, ``parts``, ``name``,
    ``size`` and ``packed``.

    A set of the largest component is compared with all others first.  A link between
    components has an end outside the largest one, so only sets there follow: a few of
    each component at first, then ever more of those that are still in question.
    """
    roots = connected_components(links)
    state = materialize(sets.select("leader", "name").join(roots.hint("merge"), F.col("name") == F.col("node"), "left")
                        .select("leader", "name", F.coalesce("root", "name").alias("root")))
    found = steps = compared = None
    most = 1
    while True:
        largest = (state.groupBy("leader", "root").agg(F.count("*").alias("n"), F.min("name").alias("name"))
                   .groupBy("leader").agg(F.max(F.struct("n", "root", "name")).alias("largest")))
        if found is None:
            chosen = materialize(largest.select("leader", "largest.name"))
            compared = chosen
        else:
            # Distances obey the triangle inequality: without another component at a
            # similar distance from a common set, a set has no link left to find.
            reach = DISTANCE_STEPS * (100 - LEAST_SIMILARITY) // 100 + 1
            placed = state.join(steps.hint("merge"), ["leader", "name"])
            others = (placed.groupBy("leader", "step").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                      .select("leader", F.explode(F.sequence(F.col("step") - reach, F.col("step") + reach)).alias("step"), "low", "high")
                      .groupBy("leader", "step").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low != high"))
            waiting = materialize(placed.join(largest, "leader").filter("root != largest.root").join(others, ["leader", "step"])
                                  .join(compared.hint("merge"), ["leader", "name"], "left_anti").select("leader", "name", "root"))
            if waiting.isEmpty():
                return found
            counts = waiting.groupBy("leader", "root").agg(F.count("*").alias("n"), F.min("name").alias("first"))
            chosen = materialize(waiting.join(counts, ["leader", "root"])
                                 .filter((F.col("name") == F.col("first")) | (F.pmod(F.xxhash64("name"), F.ceil(F.col("n") / most)) == 0))
                                 .select("leader", "name"))
            compared = materialize(compared.unionByName(chosen))
            most *= 16
        # Broadcasts of each round would pile up in the driver's memory.
        rows = sets.join(state.hint("merge"), ["leader", "name"])
        own = rows.join(chosen.hint("merge"), ["leader", "name"], "left_semi")
        shares = own.groupBy("leader").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("shares"))
        columns = ["leader", "part", "share", "name", "root", "packed"]
        sent = (own.join(shares, "leader").withColumn("share", F.pmod(F.xxhash64("name", F.lit(1)), "shares"))
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(*columns, F.lit(True).alias("chosen")))
        there = (rows.join(shares, "leader").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
                 .select(*columns, F.lit(False).alias("chosen")))
        answers = materialize(sent.unionByName(there).groupBy("leader", "part", "share")
                              .applyInPandas(_compare_chosen, "leader long, a long, b long, step long"))
        if steps is None:
            steps = answers.filter("step is not null").select("leader", F.col("a").alias("name"), "step")
        fresh = answers.filter("step is null").select("a", "b")
        found = fresh if found is None else found.unionByName(fresh)
        joined = connected_components(fresh).withColumnRenamed("root", "joined")
        state = materialize(state.join(joined.hint("merge"), F.col("root") == F.col("node"), "left")
                            .select("leader", "name", F.coalesce("joined", "root").alias("root")))


def similarity_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its key ``doc`` (``id`` and ``text_hash``), ``size`` of its
    set, and ``first``, the key with the smallest identifier that links reach.

    ASCII letters are compared in lower case.  A null or empty text has an empty
    set and links with nothing, so it is its own group.  Documents with the
    same set link with each other, repeated rows included.  Null identifiers
    sort last.  Other columns are not read.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(document_key(id_column, text_column).alias("doc"), whole_text(text_column).alias("text"))
    keyed = texts.select(F.col("doc.id").alias("id"), F.col("doc.text_hash").alias("text_hash"), "text")
    survey = materialize(
        keyed.select(F.to_json(F.struct("id", "text_hash")).alias("doc"), "text")
        .mapInPandas(_survey, "doc string, size long, name long, n long"))
    named = survey.filter("size is not null").select(
        F.from_json("doc", f"id {id_type}, text_hash long").alias("doc"), "size", "name")
    shared = spark.sparkContext.broadcast(_most_common(
        survey.filter("size is null").groupBy("name").agg(F.sum("n").alias("n")), COMMON_SHINGLES))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {_digest(s): s for s in map(shingle_set, batch["text"]) if len(s)}
            firsts = [_first_shingles(s, shared.value) for s in sets.values()]
            if not firsts:
                continue
            key = np.concatenate(firsts)
            owner = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
            part = (key % np.uint64(ranges)).astype("i4")
            order = np.argsort(part, kind="stable")
            # Within a part, half of a key tells nearly all keys apart.  The few that it
            # doesn't count as shared, which only adds comparisons.
            key, owner, part = (key[order] // np.uint64(ranges)).astype("u4"), owner[order], part[order]
            runs = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
            name = np.fromiter(sets, "i8", len(sets))[owner[runs]]
            size = np.array([len(s) for s in sets.values()], "i4")[owner[runs]]
            times = np.diff(np.append(runs, len(part))).astype("i4")

            def cut(values: np.ndarray, parts: np.ndarray) -> list[bytes]:
                bounds = np.searchsorted(parts, np.arange(ranges + 1))
                return [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

            yield pd.DataFrame({"part": np.arange(ranges, dtype="i4"), "keys": cut(key, part), "names": cut(name, part[runs]),
                                "sizes": cut(size, part[runs]), "times": cut(times, part[runs])})

    around = materialize(
        texts.select("text").mapInPandas(index, "part int, keys binary, names binary, sizes binary, times binary")
        .groupBy("part").applyInPandas(_meetings, "leader long, name long, size1 long, size2 long, times long")
        .groupBy("leader", "name").agg(F.max("size1").alias("size1"), F.max("size2").alias("size2"), F.sum("times").alias("times"),
                                       F.bool_or(F.isnull("times")).alias("large_block"))
        .filter(F.col("large_block") | _can_link()).select("leader", "name", "large_block"))
    around = _without_covered(around)
    around = around.unionByName(around.select("leader", F.col("leader").alias("name")))
    # One text stands for each set that has a leader.
    chosen = materialize(named.groupBy("name").agg(F.min("doc").alias("doc"), F.min("size").alias("size"))
                         .join(around.groupBy("name").agg(F.collect_set("leader").alias("leaders")), "name"))

    def with_leaders(chosen: DataFrame) -> DataFrame:
        # A packed text takes about a third of the room of its set.
        packed = _marked(texts, chosen).select("doc", packed_text("text").alias("packed"))
        return packed.join(chosen, "doc").select("name", "size", "packed", F.explode("leaders").alias("leader"))

    many = materialize(chosen.select("size", F.explode("leaders").alias("leader")).groupBy("leader")
                       .agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts")).filter("parts > 1"))
    if many.isEmpty():
        links = with_leaders(chosen).groupBy("leader").applyInPandas(_verify, "a long, b long")
    else:
        each = chosen.select("name", "doc", "size", F.explode("leaders").alias("leader"))

        def only(how: str) -> DataFrame:
            return materialize(each.join(many, "leader", how).groupBy("name").agg(
                F.min("doc").alias("doc"), F.min("size").alias("size"), F.collect_set("leader").alias("leaders")))

        sets = materialize(with_leaders(only("left_semi")).join(F.broadcast(many), "leader")
                           .withColumn("part", F.pmod(F.xxhash64("name"), "parts")))
        links = materialize(with_leaders(only("left_anti")).groupBy("leader").applyInPandas(_verify, "a long, b long").unionByName(
            sets.groupBy("leader", "part").applyInPandas(_verify, "a long, b long")))
        links = links.unionByName(_links_between_parts(sets, links))
    roots = connected_components(links)
    joined = (named.join(roots.hint("merge"), named["name"] == roots["node"], "left")
              .select("doc", "size", F.coalesce("root", "name").alias("root")))
    key = F.struct(F.col("doc.id").isNull().alias("no_id"), "doc.id", "doc.text_hash")
    smallest = materialize(joined.filter("size > 0").groupBy("root").agg(F.min(key).alias("first"), F.count("*").alias("n"))
                           .filter("n > 1").drop("n"))
    linked = (F.col("size") > 0) & F.col("first").isNotNull()
    return joined.join(smallest.hint("merge"), "root", "left").select(
        "doc", "size", F.when(linked, F.struct("first.id", "first.text_hash")).otherwise(F.col("doc")).alias("first"))


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the identifier, ``n_shingles`` and ``component_id``, the
    smallest identifier that links reach; see ``similarity_groups``."""
    return similarity_groups(docs, id_column, text_column).select(
        F.col("doc.id").alias(id_column), F.col("size").alias("n_shingles"), F.col("first.id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest identifier of each group, once.
    All columns are carried along, whatever their names."""
    firsts = similarity_groups(docs, id_column, text_column).select(F.col("first").alias("doc")).distinct()
    rows = docs.select(document_key(id_column, text_column).alias("doc"), F.struct("*").alias("row"))
    return rows.join(firsts, "doc").groupBy("doc").agg(F.first("row").alias("row")).select("row.*")
