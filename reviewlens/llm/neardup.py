"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

A document is a weighted set of shingles of five words: a shingle weighs as often
as it occurs, times the mean inverse document frequency of its words. Improved
consistent weighted sampling draws from each set so that two documents agree on a
draw with the probability of their weighted Jaccard similarity. Draws are banded;
documents that share a band are compared by all their draws, and the links found
are verified on the full shingle sets. Classes are the connected components.

Exact copies share one entry from the start. Documents of a band are first compared
in blocks of bounded size, and just enough pairs are verified to connect each group
that agrees. Members of bands of several blocks are then verified with a few central
ones, which joins copies that resemble only their original. Where a band still holds
several classes, their members meet in further blocks, together with their shingles.
There every pair that agrees is verified or already in one class, and only pairs that
join two classes leave the block. So no task ever holds a large band, no step makes more
pairs than a fixed multiple of its members, and a band of a million copies costs far
fewer comparisons than it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, LongType, StructField, StructType

from reviewlens.llm.arrowtext import Texts, Words, flat, mixed, slices, span_hashes, with_columns, words
from reviewlens.operators.components import connected_components, pinned

#: Words in a shingle, and the similarity from which documents are near duplicates.
SHINGLE = 5
SIMILARITY = 0.8
#: Bands of so many draws: a pair of similarity 0.8 shares at least one with probability 0.9996.
BANDS, ROWS = 20, 5
#: Pairs whose draws agree to this share are verified: almost four standard deviations below the similarity sought.
AGREEMENT = 0.65
#: Document frequencies are kept for so many slots of word hashes, whatever the vocabulary.
SLOTS = 1 << 20
#: Members of a band that are compared with each other at once.
BLOCK = 1024
#: Members of a band of several blocks that all others are compared with first, and the sample that picks them.
CENTRES, SAMPLE = 8, 16

_TABLE = 1 << 16


def _variates() -> tuple[np.ndarray, ...]:
    """Draws of the sampling's three random variables, to be picked by hash bits."""
    draw = np.random.Generator(np.random.PCG64(20_250_101))
    gamma = lambda: -np.log(draw.random(_TABLE) * draw.random(_TABLE) + 1e-300)
    scale = gamma()
    return tuple(x.astype(np.float32) for x in (scale, 1 / scale, np.log(gamma()), draw.random(_TABLE)))


def text_keys(texts: Texts, found: Words) -> np.ndarray:
    """16 bytes for each text that stand for its words in order, or for its bytes if it has none."""
    out = np.zeros((len(texts), 2), np.uint64)
    for k in range(2):
        own = mixed(found.hashes + np.uint64(k * 77 + 1)) * (2 * (np.arange(len(found)) - np.repeat(found.offsets[:-1], found.counts())).astype(np.uint64) + np.uint64(1))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(own))))
        out[:, k] = sums[found.offsets[1:]] - sums[found.offsets[:-1]]
    bare = np.flatnonzero(found.counts() == 0)
    out[bare, 0] = span_hashes(texts.data, texts.offsets[:-1][bare], texts.offsets[1:][bare])
    return out.view("V16").ravel()


def shingles(found: Words, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights, and the bounds of each text among them.

    A text of fewer than five words is one shingle.
    """
    counts = found.counts()
    n = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    owners = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(owners)) - np.repeat(np.cumsum(n) - n, n) + found.offsets[:-1][owners]
    ends = found.offsets[1:][owners]
    rarity = np.append(idf[(found.hashes % np.uint64(SLOTS)).astype(np.int64)], np.float32(0))
    hashes, weight, size = np.zeros(len(at), np.uint64), np.zeros(len(at)), np.minimum(ends - at, SHINGLE)
    padded = np.append(found.hashes, np.uint64(0))
    for k in range(SHINGLE):
        place = np.where(at + k < ends, at + k, len(found))
        hashes = mixed(hashes + np.uint64(k + 1)) + padded[place]
        weight += rarity[place]
    order = np.lexsort((hashes, owners))
    hashes, owners, weight = mixed(hashes[order]), owners[order], (weight / np.maximum(size, 1))[order]
    first = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(owners) != 0))) if len(hashes) else np.zeros(0, np.int64)
    weight = np.add.reduceat(weight, first) if len(first) else weight
    return hashes[first], weight.astype(np.float32), np.searchsorted(owners[first], np.arange(len(n) + 1))


def draws(hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """``BANDS * ROWS`` consistent weighted samples of each non-empty set, as 32-bit marks.

    A mark is the sampled value itself: it follows from the shingle and its
    quantized weight alone, so equal marks mean the same sample.
    """
    scale, inverse, log_c, shift = tables
    starts, total = offsets[:-1][np.diff(offsets) > 0], BANDS * ROWS
    out, log_w = np.full((len(starts), total), np.inf, np.float32), np.log(weights)
    odd = mixed(np.arange(1, total + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    step = 1 << 15
    for low in range(0, len(hashes), step):
        high = min(low + step, len(hashes))
        a, b = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high, "left")
        cuts = np.maximum(starts[a:b] - low, 0)
        h, w = hashes[low:high], log_w[low:high]
        for k in range(total):
            bits = (h * odd[k]).view(np.uint16).reshape(-1, 4)
            r, beta = bits[:, 3], shift[bits[:, 1]]
            level = np.floor(w * inverse[r] + beta)
            value = log_c[bits[:, 2]] - scale[r] * (level - beta + np.float32(1))
            np.minimum(out[a:b, k], np.minimum.reduceat(value, cuts), out=out[a:b, k])
    return out.view(np.uint32)


def word_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Smoothed inverse document frequency of every slot of word hashes, over all documents.

    Rare words weigh up to twice or so as much as those in every document, so a few
    rare words that replace others don't make a near copy a different text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in slices(batch, text):
                found = words(flat(part.column(part.schema.get_field_index(text))))
                pairs = np.unique(found.owners().astype(np.uint64) << np.uint64(20) | found.hashes % np.uint64(SLOTS))
                seen += np.bincount((pairs % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                n += part.num_rows
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.append(slots, -1)), "n": pa.array(np.append(seen[slots], n))})

    counts = docs.select(text).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    seen = np.zeros(SLOTS)
    seen[slots[slots >= 0]] = n[slots >= 0]
    return (1 + np.log((n[slots < 0].sum() + 1) / (seen + 1)) / 10).astype(np.float32)


def _grouped(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (later, earlier) that link all rows whose marks agree well, one pair for each group joined."""
    group = np.arange(len(marks))
    for row in range(1, len(marks)):
        alike = (marks[:row] == marks[row]).mean(1)
        near = np.flatnonzero(alike >= AGREEMENT)
        near = near[np.argsort(-alike[near], kind="stable")]
        for other in near[np.unique(group[near], return_index=True)[1]] if len(near) else ():
            yield row, int(other)
            group[group == group[other]] = row


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tables of whole blocks with the marks of their rows and the bounds of the blocks."""
    rest = None
    for batch in _with_end(batches):
        table = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        if table is None or not table.num_rows:
            continue
        places = np.stack([table["bucket"].to_numpy(), table["block"].to_numpy()], 1)
        cuts = np.flatnonzero(np.append(True, (np.diff(places, axis=0) != 0).any(1)))
        if batch is not None:
            rest = table.slice(cuts[-1])  # the last block may go on in the next batch
        else:
            cuts = np.append(cuts, table.num_rows)
        yield table, np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(table.num_rows, -1), cuts


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect each group inside a block."""
    for table, marks, cuts in _blocks(batches):
        keys, a, b = table["key"].to_pylist(), [], []
        for low, high in zip(cuts, cuts[1:], strict=False):
            for x, y in _grouped(marks[low:high]):
                a.append(keys[low + x])
                b.append(keys[low + y])
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block whose draws agree with those of a guest or host of another class."""
    for table, marks, cuts in _blocks(batches):
        guest = table["guest"].to_numpy()
        root = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        chosen = np.zeros(len(marks), bool)
        for low, high in zip(cuts, cuts[1:], strict=False):
            hosts = low + np.flatnonzero(~guest[low:high])
            theirs, roots = marks[hosts], root[hosts]
            for x in low + np.flatnonzero(guest[low:high]):
                near = ((theirs == marks[x]).mean(1) >= AGREEMENT) & (roots != root[x])
                chosen[hosts[near]] = True
                chosen[x] |= near.any()
        yield from table.select(["bucket", "key", "root", "guest"]).filter(pa.array(chosen)).to_batches()


def _joining(block: pa.Table) -> pa.Table:
    """Pairs of near duplicates that join the classes of a block: fewer than it has rows.

    Hosts that agree with most guests come first, so a group around one original joins
    after one comparison for each member.
    """
    keys, guest = block["key"].to_pylist(), block["guest"].to_numpy()
    root = block["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    marks = np.frombuffer(b"".join(block["marks"].to_pylist()), np.uint8).reshape(len(keys), -1)
    sets = list(zip(*[[part.values.to_numpy() for part in block[name].combine_chunks()] for name in ("shingles", "weights")], strict=True))
    guests, hosts = np.flatnonzero(guest), np.flatnonzero(~guest)
    near = np.stack([(marks[hosts] == marks[x]).mean(1) >= AGREEMENT for x in guests]) if len(guests) else np.zeros((0, len(hosts)), bool)
    a, b = [], []
    for place in np.argsort(-near.sum(0), kind="stable"):
        y = hosts[place]
        others = guests[near[:, place] & (root[guests] != root[y])]
        if not len(others):
            continue
        for x in others[_similar(sets[y], [sets[x] for x in others])]:
            if root[x] != root[y]:
                a.append(keys[x])
                b.append(keys[y])
                root[root == root[x]] = root[y]
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _similar(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Whether the Jaccard similarity of a shingle set to each other one is high enough, with weights or, for pairs on the edge, without."""
    order = np.argsort(one[0])
    own, weights = one[0][order], one[1][order].astype(float)
    found, theirs = (np.concatenate([other[k] for other in others]) for k in (0, 1))
    sizes = np.array([len(other[0]) for other in others])
    starts, theirs = np.cumsum(sizes) - sizes, theirs.astype(float)
    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
    both = own[at] == found
    shared = np.add.reduceat(np.where(both, np.minimum(weights[at], theirs), 0), starts)
    weighted = shared / (weights.sum() + np.add.reduceat(theirs, starts) - shared)
    common = np.add.reduceat(both.astype(np.int64), starts)
    return np.maximum(weighted, common / (len(own) + sizes - common)) >= SIMILARITY


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of near duplicates."""
    for batch in batches:
        sides = [[batch.column(batch.schema.get_field_index(f"{name}_{side}")) for name in ("shingles", "weights")] for side in "ab"]
        pairs = ([tuple(column[row].values.to_numpy() for column in side) for side in sides] for row in range(batch.num_rows))
        yield batch.select(["a", "b"]).filter(pa.array([bool(_similar(one, [other])[0]) for one, other in pairs], pa.bool_()))


def classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's id, the keys of its text and class, and the ``class_id`` it shares with its near duplicates.

    A class is named by its smallest document id; ``class_size`` counts its rows.
    Texts are compared by their words in small letters. Texts without words are
    copies only of texts with the same bytes; null is the empty text. Repeated rows
    are copies. A class whose ids are all null has a null ``class_id``.
    """
    context = docs.sparkSession.sparkContext
    rarity = context.broadcast(word_rarity(docs, text))  # of fixed size
    signature = StructType([docs.schema[doc_id], StructField("key", BinaryType()), StructField("bands", ArrayType(LongType())), StructField("marks", BinaryType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _variates()
        for batch in batches:
            for part in slices(batch, text):
                texts = flat(part.column(part.schema.get_field_index(text)))
                found = words(texts)
                full = np.flatnonzero(found.counts() > 0)
                hashes, weights, offsets = shingles(found, rarity.value)
                marks = draws(hashes, weights, offsets, tables)
                rows = marks.reshape(len(marks), BANDS, ROWS).astype(np.uint64)
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
                for k in range(ROWS):
                    band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                bands, short = np.full(part.num_rows, None, object), np.full(part.num_rows, None, object)
                small = (mixed(marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)
                for place, row in enumerate(full):
                    bands[row], short[row] = band[place].view(np.int64), small[place].tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column(part.schema.get_field_index(doc_id)), pa.array([k.tobytes() for k in text_keys(texts, found)], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(short, pa.binary())], signature.names)

    signed = pinned(docs.select(doc_id, text).mapInArrow(sign, signature), "neardup")
    distinct = pinned(signed.where("bands IS NOT NULL").groupBy("key").agg(F.first("bands").alias("bands"), F.first("marks").alias("marks")), "neardup")
    members = _members(distinct)
    links = _candidates(members, distinct)

    # Members of bands of several blocks may have their only partners in other blocks.
    wanted = pinned(links.select(F.explode(F.array("a", "b")).alias("key")).unionByName(members.where(F.col("n") > BLOCK).select("key")).distinct(), "neardup")
    sets = StructType([StructField("key", BinaryType()), StructField("shingles", ArrayType(LongType())), StructField("weights", ArrayType(FloatType()))])
    ids = pinned(signed.join(wanted, "key").groupBy("key").agg(F.min(doc_id).alias(doc_id)), "neardup")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = flat(part.column(part.schema.get_field_index(text)))
                found = words(texts)
                hashes, weights, offsets = shingles(found, rarity.value)
                at = pa.array(offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in text_keys(texts, found)], pa.binary()),
                                                  pa.ListArray.from_arrays(at, pa.array(hashes.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(weights))], sets.names)

    full = docs.select(doc_id, text).join(ids.select(F.col(doc_id).alias("_id")), F.col(doc_id).eqNullSafe(F.col("_id")), "left_semi").select(text).mapInArrow(weigh, sets)
    full = pinned(full.join(wanted, "key", "left_semi").dropDuplicates(["key"]), "neardup")
    side = lambda s: full.select(F.col("key").alias(s), F.col("shingles").alias(f"shingles_{s}"), F.col("weights").alias(f"weights_{s}"))
    verified = lambda pairs: pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similarity, "a binary, b binary")

    roots = pinned(connected_components(verified(links)), "neardup")
    members = members.where("n > 2")  # the only pair of two is verified
    joined = lambda found: pinned(connected_components(found.unionByName(roots.select(F.col("node").alias("a"), F.col("component").alias("b")))), "neardup")
    central = pinned(verified(_pairs(_central(members.where(F.col("n") > BLOCK), roots, distinct)).join(links, ["a", "b"], "left_anti")), "neardup")
    if not central.isEmpty():
        roots = joined(central)
    last = pinned(_between(members, roots, distinct, full), "neardup")
    if not last.isEmpty():
        roots = joined(last)

    rooted = pinned(signed.select(doc_id, "key").join(roots, F.col("key") == F.col("node"), "left")
                    .select(doc_id, "key", F.coalesce("component", "key").alias("root")), "neardup")
    named = pinned(rooted.groupBy("root").agg(F.min(doc_id).alias("class_id"), F.count(F.lit(1)).alias("class_size")), "neardup")
    return rooted.join(named, "root").select(doc_id, "key", F.col("root").alias("class_key"), "class_id", "class_size")


def _members(distinct: DataFrame) -> DataFrame:
    """The keys in each band that several share, with their number."""
    members = distinct.select("key", F.explode("bands").alias("bucket"))
    sizes = pinned(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "neardup")
    return pinned(members.join(sizes, "bucket").select("bucket", "key", "n"), "neardup")


def _pairs(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _dealt(blocks: DataFrame, distinct: DataFrame) -> DataFrame:
    """``blocks`` with the marks of their keys, each block in one task and in an order of its own."""
    return (blocks.join(distinct.select("key", "marks"), "key").repartition("bucket", "block")
            .sortWithinPartitions("bucket", "block", F.xxhash64("key", "bucket")))


def _candidates(members: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs of keys whose draws agree well, enough of them to connect every group of such documents in a block."""
    block = F.pmod(F.xxhash64("key", "bucket", "n"), F.ceil(F.col("n") / BLOCK))
    return pinned(_pairs(_dealt(members.select("bucket", "key", block.alias("block")), distinct).mapInArrow(_links, "a binary, b binary")), "neardup")


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` of bands that hold several classes, with their class."""
    placed = pinned(members.join(roots, F.col("key") == F.col("node"), "left").select("bucket", "key", F.coalesce("component", "key").alias("root")), "neardup")
    mixed_bands = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return placed.join(mixed_bands.select("bucket"), "bucket", "left_semi")


def _central(members: DataFrame, roots: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs of each key with the central keys of its band that it agrees with, if they are of other classes.

    Central are the few that agree best with a sample of the band, such as an original
    that many copies differ from in different places.
    """
    placed = pinned(_rooted(members, roots).join(distinct.select("key", "marks"), "key"), "neardup")
    first = Window.partitionBy("bucket").orderBy(F.xxhash64("key", "bucket"), "key")
    sample = placed.select("bucket", "marks", F.row_number().over(first).alias("n")).where(F.col("n") <= SAMPLE)
    sample = sample.groupBy("bucket").agg(F.collect_list("marks").alias("sample"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [(np.frombuffer(b"".join(sample), np.uint8).reshape(len(sample), -1) == np.frombuffer(marks, np.uint8)).mean() for marks, sample in zip(batch["marks"].to_pylist(), batch["sample"].to_pylist(), strict=True)]
            yield batch.drop_columns(["sample"]).append_column("alike", pa.array(alike, pa.float64()))

    kind = "bucket long, key binary, root binary, marks binary"
    scored = placed.join(sample, "bucket").select("bucket", "key", "root", "marks", "sample").mapInArrow(score, f"{kind}, alike double")
    best = Window.partitionBy("bucket").orderBy(F.desc("alike"), "key")
    centres = scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= CENTRES)
    centres = pinned(centres.groupBy("bucket").agg(F.collect_list(F.struct(F.col("key").alias("b"), F.col("root").alias("other"), F.col("marks").alias("theirs"))).alias("centres")), "neardup")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in batch.to_pylist():
                own = np.frombuffer(row["marks"], np.uint8)
                found = [c["b"] for c in row["centres"] if c["other"] != row["root"] and (np.frombuffer(c["theirs"], np.uint8) == own).mean() >= AGREEMENT]
                a += [row["key"]] * len(found)
                b += found
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return placed.join(centres, "bucket").select("key", "root", "marks", "centres").mapInArrow(near, "a binary, b binary")


def _crossed(placed: DataFrame, size: Column, block: int) -> DataFrame:
    """Each part of the guests of a band with each part of its hosts, as blocks of ``block`` in ``size``, more or less."""
    sizes = placed.groupBy("bucket").agg(*[F.ceil(F.sum(F.when(side, size).otherwise(0)) / block).alias(name) for side, name in ((~F.col("guest"), "hosts"), (F.col("guest"), "guests"))])
    own = lambda parts: F.pmod(F.xxhash64("key", "bucket", parts), parts)
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    placed = placed.join(pinned(sizes.where("hosts > 0 AND guests > 0"), "neardup"), "bucket")
    hosts = placed.where(~F.col("guest")).withColumn("host_part", own("hosts")).withColumn("guest_part", each("guests"))
    guests = placed.where("guest").withColumn("host_part", each("hosts")).withColumn("guest_part", own("guests"))
    return hosts.unionByName(guests).withColumn("block", F.col("host_part") * F.col("guests") + F.col("guest_part"))


def _between(members: DataFrame, roots: DataFrame, distinct: DataFrame, full: DataFrame) -> DataFrame:
    """Near duplicates that join the remaining classes of each band.

    All members of a band are hosts, and those outside its largest class are guests, so
    every pair of two classes meets in a block. Only keys that agree with one of another
    class bring their shingles there.
    """
    placed = pinned(_rooted(members, roots), "neardup")
    main = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(F.max_by("root", "n").alias("main"))
    placed = placed.withColumn("guest", F.lit(False)).unionByName(placed.join(main, "bucket").where("root != main").select("bucket", "key", "root", F.lit(True).alias("guest")))
    blocks = _crossed(placed, F.lit(1), BLOCK).select("bucket", "key", "root", "guest", "block")
    found = _dealt(blocks, distinct).mapInArrow(_involved, "bucket long, key binary, root binary, guest boolean")
    sets = full.join(distinct.select("key", "marks"), "key").withColumn("size", F.size("shingles"))
    found = pinned(found, "neardup").distinct().join(sets.select("key", "size"), "key")
    blocks = _crossed(pinned(found, "neardup"), F.col("size"), BLOCK * 512).select("bucket", "key", "root", "guest", "block")
    return blocks.join(sets.drop("size"), "key").groupBy("bucket", "block").applyInArrow(_joining, "a binary, b binary")


def keep_one(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class: one with the smallest id, whole and unchanged."""
    found = pinned(classes(docs, text, doc_id), "neardup")
    # Nulls last: the first of a class is its smallest id.
    chosen = found.groupBy("class_key").agg(F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), "key")).alias("first"))
    rows = found.groupBy(F.col(doc_id).alias("id"), "key").agg(F.count(F.lit(1)).alias("n"))
    chosen = pinned(chosen.select("first.id", "first.key"), "neardup")
    repeated = rows.where("n > 1").join(chosen, rows["key"].eqNullSafe(chosen["key"]) & rows["id"].eqNullSafe(chosen["id"]), "left_semi")

    def keys(batch: pa.RecordBatch) -> dict:
        texts = flat(batch.column(batch.schema.get_field_index(text)))
        return {"_text_key": pa.array([k.tobytes() for k in text_keys(texts, words(texts))], pa.binary())}

    keyed = with_columns(docs, text, StructType([StructField("_text_key", BinaryType())]), keys)
    same = lambda other: (F.col("_text_key") == other["key"]) & F.col(doc_id).eqNullSafe(other["id"])
    kept = keyed.join(chosen, same(chosen), "left_semi")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    kept, repeated = pinned(kept, "neardup"), pinned(repeated.select("id", "key"), "neardup")
    return kept.join(repeated, same(repeated), "left_anti").unionByName(
        kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["_text_key"])).select(*docs.columns)
