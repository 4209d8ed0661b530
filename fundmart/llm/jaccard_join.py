"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents are searched with signature trees: a leaf holds a document's n-grams as a bitmap,
an inner node the union of its leaves' bitmaps and the range of their sizes. Two trees are
walked together, and a pair of nodes is left out when the overlap its bitmaps and sizes
allow is too small. What remains is compared exactly.

Spark decides which documents share a tree. Documents are split by size, and their n-grams
into segments by hash. Two documents similar enough differ in fewer n-grams than there are
segments, so several segments are the same in both, and each document can leave out all but
one of that number. It leaves out those that most documents have, so a passage or line that
many share does not bring them together unless little else differs. Documents that share a
remaining segment belong to the same family, and each family gets a tree. No similar pair
is lost. Each segment is shuffled once; those found to be common in a sample of the documents
are spread over many tasks.
Equal sets are folded before, and large families are split into blocks whose trees are
joined pairwise, so one task never holds more than two blocks.

Null and empty texts have no n-grams and match nothing. A row with a null id is measured
but not linked, and its component is null. Rows that repeat an id share a component with
whatever either row matches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fundmart import storage
from fundmart.llm.components import connected_components
from fundmart.llm.exact_dedup import filter_before_shuffle

U = np.uint64
#: Documents whose sizes differ by less than this factor share segments.
SIZE_STEP = 1.6
LEAF = 16
LINK_SCHEMA = "a long, b long"
PROFILE_SCHEMA = "doc_id long, n_shingles long, set_id long"
MARK_SCHEMA = "set_id long, level int, spare int, mark long"
#: A segment is common if more than ``COMMON`` of about ``SAMPLE`` documents have it.
SAMPLE, COMMON = 20_000, 40


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[U(1)], np.cumprod(np.full(count - 1, base, U))])


class Hasher:
    """Hashes the n-grams of a text as ranges of one running polynomial over its bytes."""

    base = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.bytes = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=U)
        self.grow(1 << 14)

    def grow(self, size: int) -> None:
        self.up, self.down = _powers(self.base, size), _powers(pow(self.base, -1, 2 ** 64), size)

    def ngrams(self, text: str | None, n: int) -> np.ndarray:
        """Sorted distinct hashes of runs of ``n`` words, or of all words if there are fewer."""
        words = b" ".join((text or "").encode().lower().split())
        if not words:
            return np.empty(0, U)
        raw = np.frombuffer(words, np.uint8)
        if len(raw) >= len(self.up):
            self.grow(2 * len(raw))
        gaps = np.flatnonzero(raw == 32)
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(raw)]
        sums = np.concatenate([[U(0)], np.cumsum(self.bytes[raw] * self.up[:len(raw)])])
        n = min(n, len(starts))
        starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
        found = np.sort(mixed((sums[ends] - sums[starts]) * self.down[starts]))
        return found[np.r_[True, found[1:] != found[:-1]]]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different inputs stay different."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


class Segments:
    """The segment signatures by which similar sets meet. ``percent`` is the least similarity."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        # Below this size, sets are similar only if they are equal.
        self.levels = [-(-percent // (100 - percent))]
        while self.levels[-1] < 1 << 40:
            self.levels.append(max(self.levels[-1] + 1, int(self.levels[-1] * SIZE_STEP)))

    def signatures(self, ngrams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each level, how many of its segments the set can spare, and their marks.

        Similar sets differ in at most ``differing`` segments, so of any ``differing + 1`` one is
        the same in both. If all sets spare the first segments of one common order, it is kept by both."""
        size = len(ngrams)
        if size < self.levels[0]:
            return
        level = int(np.searchsorted(self.levels, size, "right")) - 1
        sums = np.concatenate([[U(0)], np.cumsum(mixed(ngrams + U(1)))])
        # A set also meets those of higher levels that are at most 100 / percent times as large.
        above = int(np.searchsorted(self.levels, 100 * size // self.percent, "right"))
        for at in range(level, above):
            largest = self.levels[at + 1] - 1
            differing = 2 * largest * (100 - self.percent) // (100 + self.percent)
            count = differing + 2 + differing // 5
            edges = np.r_[np.searchsorted(ngrams, np.arange(count, dtype=U) * U(2 ** 64 // count)), size]
            marks = mixed(sums[edges[1:]] - sums[edges[:-1]] + np.arange(count, dtype=U) * U(0x9E3779B97F4A7C15) + U(at))
            filled = edges[1:] > edges[:-1]
            # This set's own partners can be smaller than the largest of the level.
            differing = (size + min(largest, 100 * size // self.percent)) * (100 - self.percent) // (100 + self.percent)
            # Empty segments say little; they count only where too few others could be shared.
            spare = int(filled.sum()) - differing - 1
            # 48 bits tell segments apart well enough and take less room in the shuffle.
            yield at, max(spare, 0), ((marks[filled] if spare >= 0 else marks) >> U(16)).view(np.int64)


class SignatureTree:
    """Bitmaps and size ranges over sets; ``levels[0]`` are the sets, each further level joins two nodes."""

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        packed = np.zeros((len(sets), bits // 64), U)
        for row, s in zip(packed, self.sets):
            marked = np.zeros(bits, bool)
            marked[(s & U(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(marked).view(U)
        folded = sizes - np.bitwise_count(packed).sum(1, dtype=np.int64)
        self.levels = [(packed, sizes, sizes, folded)]
        group = LEAF
        while len(self.levels[-1][0]) > 1:
            maps, low, high, folded = self.levels[-1]
            at = np.arange(0, len(maps), group)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(folded, at)))
            group = 2


def _possible(a: tuple, rows_a: np.ndarray, b: tuple, rows_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold similar sets, by sizes and by the largest possible overlap."""
    (maps_a, low_a, high_a, fold_a), (maps_b, low_b, high_b, fold_b) = ([c[r] for c in t] for t, r in ((a, rows_a), (b, rows_b)))
    fits = (100 * high_a[:, None] >= percent * low_b) & (100 * high_b >= percent * low_a[:, None])
    shared = np.bitwise_count(maps_a[:, None] & maps_b).sum(2, dtype=np.int64)
    overlap = shared + np.minimum(fold_a[:, None], fold_b)
    return fits & ((100 + percent) * overlap >= percent * (low_a[:, None] + low_b))


def similar_links(left: SignatureTree, right: SignatureTree, percent: int, names: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two trees; pairs already connected are skipped."""
    same, parent, links = left is right, {}, []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    def compare(i: int, j: int) -> None:
        a, b = int(names[0][left.order[i]]), int(names[1][right.order[j]])
        if root(a) == root(b):
            return
        x, y = left.sets[i], right.sets[j]
        both = np.sort(np.concatenate([x, y]))
        overlap = int((both[1:] == both[:-1]).sum())
        if 100 * overlap >= percent * (len(both) - overlap):
            parent[root(a)] = root(b)
            links.append((a, b))

    depth = [len(left.levels) - 1, len(right.levels) - 1]
    ahead = [(depth[0], 0, depth[1], 0)]
    while ahead:
        k, i, m, j = ahead.pop()
        # The higher of the two nodes is opened, or both if they are level.
        rows = [np.arange(n, min(len(t.levels[d - 1][0]), n + w)) if opened else np.array([at])
                for t, d, at, opened in ((left, k, i, k >= m and k > 0), (right, m, j, m >= k and m > 0))
                for w in [LEAF if d == 1 else 2] for n in [at * w]]
        k, m = (k - 1, m) if k > m else (k, m - 1) if m > k else (max(k - 1, 0), max(m - 1, 0))
        fits = _possible(left.levels[k], rows[0], right.levels[m], rows[1], percent)
        for x, y in zip(*np.nonzero(fits)):
            a, b = int(rows[0][x]), int(rows[1][y])
            if same and k == m and b < a:
                continue
            if k == m == 0:
                if not (same and a == b):
                    compare(a, b)
            else:
                ahead.append((k, a, m, b))
    return links


def _links_of(rows: Iterator[tuple], hasher: Hasher, n: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links of one family, or of two of its blocks; rows are (side, set_id, text)."""
    sides = ([], [])
    for side, set_id, text in rows:
        ngrams = hasher.ngrams(text, n)
        if set_id == _set_id(ngrams):  # an id can have several texts
            sides[side].append((set_id, ngrams))
    sides = [list({k: (k, s) for k, s in side}.values()) for side in sides]
    if not sides[0]:
        return
    # Sparse bitmaps bound the overlap closely, which saves most exact comparisons.
    usual = int(np.median([len(s) for side in sides for _, s in side]))
    bits = min(1 << 16, 1 << max(9, (16 * usual).bit_length()))
    trees = [SignatureTree([s for _, s in side], bits) if side else None for side in sides]
    names = [[k for k, _ in side] for side in sides]
    yield from (similar_links(trees[0], trees[1], percent, names) if trees[1]
                else similar_links(trees[0], trees[0], percent, [names[0]] * 2))


def _set_id(ngrams: np.ndarray) -> int:
    return int(mixed(np.array([mixed(ngrams ^ U(0x5851F42D4C957F2D)).sum(dtype=U) + U(len(ngrams))])).view(np.int64)[0])


def link_documents(docs: DataFrame, *, words: int = 3, percent: int = 90, block_sets: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when ``100 * intersection >= percent * union`` of their n-grams of
    ``words`` words; ``component_id`` is the smallest id that links lead to. A tree holds
    about ``block_sets`` sets at most."""
    spark = docs.sparkSession
    folder = storage.job_folder(spark, "jaccard-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [hasher.ngrams(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ngrams) for ngrams in found], pa.int64()),
                 pa.array([_set_id(ngrams) if len(ngrams) else None for ngrams in found], pa.int64())],
                names=["doc_id", "n_shingles", "set_id"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, segments, seen = Hasher(), Segments(percent), set()
        for part in (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000)):
            found = []
            for text in part.column(1):
                ngrams = hasher.ngrams(text.as_py(), words)
                # Equal sets have equal segments: once per task is enough.
                if len(ngrams) and (set_id := _set_id(ngrams)) not in seen:
                    found += [(set_id, *signature) for signature in segments.signatures(ngrams)]
                    if len(seen) < 1_000_000:
                        seen.add(set_id)
            if found:
                *each, marks = zip(*found)
                sizes = [len(m) for m in marks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(c, k), sizes)) for c, k in zip(each, (np.int64, np.int32, np.int32))]
                    + [pa.array(np.concatenate(marks))], names=["set_id", "level", "spare", "mark"])

    profiles = stored(texts.mapInArrow(profile, PROFILE_SCHEMA), "profiles")
    sets = (profiles.where("doc_id is not null and set_id is not null")
            .groupBy("set_id").agg(F.min("doc_id").alias("first_id")))

    # Marks that many sets have; the sample bounds how many there can be.
    linkable = texts.where("doc_id is not null")
    sampled = linkable.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-max(profiles.count(), 1) // SAMPLE))) == 0)
    common = stored(sampled.mapInArrow(mark, MARK_SCHEMA).groupBy("mark").agg(F.count_distinct("set_id").alias("usual"))
                    .where(F.col("usual") > COMMON), "common")

    # Each set keeps the segments it shares with others, without the most common ones that it can spare.
    spread = F.when(F.col("usual").isNotNull(), F.pmod(F.xxhash64("set_id"), F.lit(1000)).cast("int")).otherwise(-1)
    same = Window.partitionBy("mark", "spread")
    marks = (linkable.mapInArrow(mark, MARK_SCHEMA).join(F.broadcast(common), "mark", "left").withColumn("spread", spread)
             .select("set_id", "level", "spare", "usual", "spread", "mark")
             .withColumns({"n": F.count("*").over(same), "least": F.min("set_id").over(same), "most": F.max("set_id").over(same)})
             .where("usual is not null or least < most"))
    # One order for all sets: common marks first, then by how many rows have them.
    common_first = F.sort_array(F.collect_set(F.struct(
        F.coalesce("usual", F.lit(0)).alias("usual"), F.when(F.col("usual").isNull(), F.col("n")).otherwise(0).alias("n"), "mark")), asc=False)
    kept = stored(marks.groupBy("set_id", "level", "spare").agg(common_first.alias("found"))
                  .where(F.size("found") > F.col("spare"))
                  .select("set_id", F.explode(F.slice("found", F.col("spare") + 1, F.size("found"))).alias("found"))
                  .select("set_id", "found.mark"), "kept")

    # Families: sets that share a kept segment, linked through the smallest set that has it.
    least = kept.groupBy("mark").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    candidates = stored(kept.join(least, "mark").where("set_id > least")
                        .select(F.col("set_id").alias("a"), F.col("least").alias("b")).distinct(), "candidates")
    families = connected_components(candidates).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    families = stored(families, "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    members = stored(families.join(sizes, "family").join(sets, "set_id"), "members").where("members > 1")
    with filter_before_shuffle(spark, members.count()):
        found = stored(texts.join(members.withColumnRenamed("first_id", "doc_id"), "doc_id")
                       .select("family", "members", "set_id", "text"), "texts")

    # A family of up to one block is compared with itself; larger ones block by block.
    blocks = F.ceil(F.col("members") / block_sets).cast("int")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    units = (found.withColumn("blocks", blocks).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "set_id", "text"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        rows = (row for batch in batches for at in range(0, batch.num_rows, 256)
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)))
        for _, unit in groupby(rows, key=lambda row: row[:3]):
            links = [*_links_of((row[3:] for row in unit), hasher, words, percent)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    keys = ["family", "i", "j"]
    links = stored(units.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, LINK_SCHEMA), "links")

    linked = connected_components(links).withColumnRenamed("node", "set_id").join(sets, "set_id")
    linked = stored(linked, "linked")
    least = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    names = linked.join(least, "component").select("set_id", "linked_id")
    classes = sets.join(names, "set_id", "left").select("set_id", F.coalesce("linked_id", "first_id").alias("class_id"))
    return (profiles.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
                    .alias("component_id")))
