"""Documents whose sets of word shingles are alike: a size-aware heavy-light join.

Equal sets are joined first, so one stands for all.  Small ("light") sets are then
compared by their subsets: two sets are alike only if both hold the same subset
with at most a fixed number of shingles left out, and all such subsets are listed.
Large ("heavy") sets are compared through inverted lists of their rarest shingles,
of which two alike sets share at least ``COMMON_KEYS``.  The size at which the lists
become cheaper is computed from the lengths of the lists.

A group of near copies does not turn into all of its pairs.  First every member of
a long list is compared with one of them, the pivot.  Then only members of different
components are compared.  Short lists give all such pairs.  The members of long ones
meet in tasks of bounded size, which compare sketches of the sets and return only
the pairs that the sketches do not prove different.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clickrelay.llm.components import connected_components
from clickrelay.llm.tables import written
from clickrelay.llm.text_arrays import find_words, list_array, mixed, ngram_hashes, text_chunks

#: Shingles are counted in this many slots to tell rare ones from common ones.
FREQUENCY_SLOTS = 1 << 20
#: Subsets leave out at most this many shingles.
MOST_LEFT_OUT = 2
#: Alike sets have this many shingles in common among the rarest of both, unless they are too small.
COMMON_KEYS = 3
#: Lists of at most this many sets give all pairs, longer ones those with similar sketches; the links are the same.
SHORT_LIST = 32
#: Members of a long list that one task compares with as many others.
BLOCK_SETS = 4096
#: Least bits of the parity sketch that proves most pairs of sets different; a larger set has up to two bits a shingle.
SKETCH_BITS = 1024


def left_out(size: int, percent: int) -> int:
    """How many of a set's shingles another one may lack if their Jaccard similarity is at least ``percent``."""
    return size * (100 - percent) // 100


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; texts with fewer words have one shingle, those without words none."""
    for chunk in text_chunks(texts):
        found = find_words(chunk, lower=True)
        shingles = ngram_hashes(found.hash, words)
        for begin, end in zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True):
            if end - begin >= words:
                yield np.unique(shingles[begin:end - words + 1])
            elif end > begin:
                yield ngram_hashes(found.hash[begin:end], end - begin) ^ np.uint64(end - begin)
            else:
                yield np.zeros(0, np.uint64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Roughly how many documents hold the shingles of each slot.

    A task reports the slots that stand out in it.  The result orders shingles and
    nothing else: any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], words):
                counts[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)] += 1
        slots = np.flatnonzero(counts > 4 + 4 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FREQUENCY_SLOTS, np.int32)
    counts[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def signatures(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per document: the set's size ``n``, its 128-bit ``hash``, its rarest shingles, a parity sketch, and their lists' length."""
    smallest_heavy = (MOST_LEFT_OUT + 1) * 100 // (100 - percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, rare, sketches, scans = [], [], [], [], []
            for shingles in shingle_sets(batch["text"], words):
                count = frequencies[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]
                order = np.lexsort((shingles, count))
                prefix = left_out(len(shingles), percent) + COMMON_KEYS
                sizes.append(len(shingles))
                hashes.append(shingles.sum(dtype=np.uint64).tobytes() + mixed(shingles + np.uint64(1)).sum(dtype=np.uint64).tobytes())
                rare.append(shingles[order[:len(shingles) if len(shingles) < smallest_heavy else prefix]].view(np.int64))
                width = max(SKETCH_BITS, 1 << len(shingles).bit_length())
                bits = np.bincount((mixed(shingles) % np.uint64(width)).astype(np.int64), minlength=width) & 1
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                scans.append(int(count[order[:prefix]].sum(dtype=np.int64)) + prefix)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), list_array(rare, pa.int64()),
                 list_array(sketches, pa.int64()), pa.array(scans, pa.int64())], ["doc_id", "n", "hash", "rare", "sketch", "scan"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(docs.mapInArrow(sign, f"doc_id {kind}, n bigint, hash binary, rare array<bigint>, sketch array<bigint>, scan bigint"),
                   "shingle-signatures")


def light_boundary(sets: DataFrame, percent: int) -> int:
    """The largest set size for which listing subsets costs less than scanning inverted lists."""
    limit = (MOST_LEFT_OUT + 1) * 100 // (100 - percent)
    sizes = sets.filter((F.col("n") > 0) & (F.col("n") < limit)).groupBy("n").agg(F.count(F.lit(1)).alias("sets"), F.sum("scan").alias("scan"))
    saved, best, boundary = 0, 0, 0
    for row in sorted(sizes.collect()):
        subsets = sum(comb(row.n, k) for k in range(left_out(row.n, percent) + 1))
        saved += row.scan - row.sets * subsets
        if saved >= best:
            best, boundary = saved, row.n
    return boundary


def _subsets(percent: int) -> Callable[[Column], Column]:
    """A column function from a set to the hashes of its subsets that leave out few enough shingles."""

    @F.arrow_udf(ArrayType(LongType()))
    def subsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            out = []
            for row in sets:
                shingles = row.values.to_numpy().view(np.uint64)
                total = shingles.sum(dtype=np.uint64)
                most = left_out(len(shingles), percent)
                sums = [np.array([total])]
                sums += [np.array([total - sum(c, np.uint64(0)) for c in combinations(shingles, k)], np.uint64) for k in range(1, most + 1)]
                out.append(mixed(np.concatenate(sums)).view(np.int64))
            yield list_array(out, pa.int64())

    return subsets


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """What alike sets have in common: subsets of light sets (``place`` is null), rare shingles of heavy ones."""
    boundary = light_boundary(sets, percent)
    light = sets.filter(F.col("n") <= boundary).select("id", "n", F.lit(None).cast("int").alias("place"), F.explode(_subsets(percent)("rare")).alias("key"))
    # Light sets that may be alike to the smallest heavy ones are listed with these, too.
    heavy = (sets.filter(F.col("n") * 100 >= (boundary + 1) * percent)
             .select("id", "n", F.posexplode(F.slice("rare", F.lit(1), (F.floor(F.col("n") * (100 - percent) / 100) + COMMON_KEYS).cast("int"))).alias("place", "key")))
    return light.unionByName(heavy)


def _sizes_fit(percent: int) -> Column:
    """Whether the sets ``x`` and ``y`` are similar enough in size to be alike."""
    return 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")


def _places_fit(percent: int) -> Column:
    """Whether the sets ``x`` and ``y`` can be alike if a common key has these places in them."""
    n, m, i, j = F.col("x.n"), F.col("y.n"), F.col("x.place"), F.col("y.place")
    most = F.least(i, j) + F.least(n - i, m - j)
    return F.coalesce((100 + percent) * most >= percent * (n + m), i.isNull() & j.isNull())


def _shared(keys: DataFrame, percent: int) -> DataFrame:
    """The keys of several sets, with a ``pivot`` and the number of ``members`` of each list.

    ``weight`` is how far a common key goes towards ``COMMON_KEYS``: all the way if
    it is a subset or the set is so small that alike ones may share fewer shingles.
    """
    same, enough = Window.partitionBy("key"), F.col("place").isNull() | (F.col("n") * percent < 100 * COMMON_KEYS)
    return written(keys.withColumn("members", F.count(F.lit(1)).over(same)).withColumn("pivot", F.min("id").over(same)).filter("members > 1")
                   .withColumn("weight", F.when(enough, COMMON_KEYS).otherwise(1)), "shared-keys", release=True)


def _differing_bits(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many bits a sketch differs from each row of ``others``; the wider ones are folded to the width of the narrower."""
    while len(own) > others.shape[1]:
        own = own[:len(own) // 2] ^ own[len(own) // 2:]
    while others.shape[1] > len(own):
        others = others[:, :others.shape[1] // 2] ^ others[:, others.shape[1] // 2:]
    return np.bitwise_count(others ^ own).sum(1, dtype=np.int64)


def _long_list_pairs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``weight``) of members of long lists that are in different components and have similar sketches.

    A list is dealt into blocks, and each two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("members") / BLOCK_SETS)
    kind = lists.schema["id"].dataType.simpleString()
    met = (lists.join(sets.select("id", "sketch"), "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
           .select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "n", "component", "weight", "sketch"))

    def compare(members: pa.Table) -> pa.Table:
        members = members.combine_chunks().sort_by("n")
        n, block, component, weight = (members[c].to_numpy() for c in ("n", "block", "component", "weight"))
        one_block = members["first"][0] == members["second"][0]
        sketches, width = members["sketch"].combine_chunks(), pc.list_value_length(members["sketch"]).to_numpy()
        # Sketches get wider with n, so equal widths stand together.
        edges = np.flatnonzero(np.append(np.diff(width, prepend=0) != 0, True))
        ranges = [(x, y, sketches[x:y].flatten().to_numpy().reshape(y - x, -1)) for x, y in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        last = np.searchsorted(n * percent, 100 * n, "right")
        found = [(np.zeros(0, np.int64),) * 2]
        for x, y, rows in ranges:
            for i in range(x, y):
                for begin, end, others in ranges:
                    begin_i, end_i = max(begin, i + 1), min(end, int(last[i]))
                    if begin_i >= end_i:
                        continue
                    at = np.arange(begin_i, end_i)
                    at = at[(component[at] != component[i]) & (one_block | (block[at] != block[i]))]
                    if len(at):
                        differ = _differing_bits(rows[i - x], others[at - begin])
                        at = at[(100 + percent) * differ <= (100 - percent) * (n[at] + n[i])]
                        found.append((np.full(len(at), i), at))
        a, b = (np.concatenate(ends) for ends in zip(*found, strict=True))
        return pa.table({"a": members["id"].take(pa.array(a)), "b": members["id"].take(pa.array(b)), "weight": np.maximum(weight[a], weight[b])})

    return (met.groupBy("key", "first", "second").applyInArrow(compare, f"a {kind}, b {kind}, weight int")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "weight"))


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that their sketches do not prove different, with the sum of their sizes (``total``)."""
    first, second = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    def folded(sketch: str, other: str) -> Column:
        """A sketch at the width of the other one, if that is half as wide: bits that fall together are added."""
        half = F.size(other)
        return F.when(F.size(sketch) > half, F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
                      ).otherwise(F.col(sketch))

    # Sets that differ in d shingles have sketches that differ in d bits at most.
    bits = F.zip_with(folded("sketch_a", "sketch_b"), folded("sketch_b", "sketch_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda t, x: t + F.coalesce(x, F.lit(0)))
    total = F.col("n_a") + F.col("n_b")
    return written(pairs.join(first, "a").join(second, "b").filter((100 + percent) * differ <= (100 - percent) * total)
                   .select("a", "b", total.alias("total")), "similar-candidates", release=True)


def _whole_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets (``shingles``) of the documents (``doc_id``) that ``ids`` lists."""

    @F.arrow_udf(ArrayType(LongType()))
    def shingled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield list_array([s.view(np.int64) for s in shingle_sets(texts, words)], pa.int64())

    ids = written(ids, "similar-ids")
    return written(docs.join(ids, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
                   .select("doc_id", shingled("text").alias("shingles")), "similar-sets", release=True)


def _with_links(links: DataFrame | None, pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``links`` and those of ``pairs`` that join further components by sets that are alike.

    A set is compared with sixteen of its candidates first, then with more; candidates
    that have come into its own component meanwhile are left out.
    """
    whole = _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, words)
    shared, most = F.size(F.array_intersect("set_a", "set_b")), 16
    while not pairs.isEmpty():
        ranked = written(pairs.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy("b"))), "ranked-candidates")
        now = written(ranked.filter(F.col("rank") <= most).drop("rank"), "compared-candidates")   # often small enough to broadcast
        first, second = (now.join(whole, F.col(x) == F.col("doc_id")).select("a", "b", "total", F.col("shingles").alias(f"set_{x}")) for x in "ab")
        alike = first.join(second.drop("total"), ["a", "b"]).filter(100 * shared >= percent * (F.col("total") - shared)).select("a", "b")
        links = written(links.union(alike) if links else alike, "similar-links", release=True)
        pairs = ranked.filter(F.col("rank") > most).drop("rank")
        if not pairs.isEmpty():
            pairs, most = written(_across(pairs, connected_components(links)), "similar-candidates"), 16 * most
    return links if links else pairs.select("a", "b")


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose sets are in different components."""
    for x in "ab":
        own = components.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}"))
        pairs = pairs.join(own, x, "left").withColumn(f"component_{x}", F.coalesce(f"component_{x}", x))
    return pairs.filter("component_a != component_b").select("a", "b", "total")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents joined by links between alike sets: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words (A-Z as a-z), or
    its only run if it has fewer.  Two documents are linked if the Jaccard
    similarity of their sets is at least ``percent`` / 100; ``component_id`` is
    the smallest id that links lead to.  A null or empty text is linked with
    nothing.  Rows that share an id must share their text.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    frequencies = shingle_frequencies(docs, words)
    signed = signatures(docs, words, percent, frequencies)
    groups = written(signed.filter("n > 0").groupBy("hash").agg(F.min("doc_id").alias("id")), "equal-sets")
    sets = written(signed.join(groups.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
                   .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "distinct-sets", release=True)
    lists = _shared(_keys(sets, percent), percent)
    x, y, same_key, fit = lists.alias("x"), lists.alias("y"), F.col("x.key") == F.col("y.key"), _sizes_fit(percent) & _places_fit(percent)
    stars = (x.filter(F.col("members") > SHORT_LIST).join(lists.filter("id = pivot").alias("y"), same_key & (F.col("x.id") != F.col("y.id")) & fit)
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    links = _with_links(None, _near(stars, sets, percent), docs, words, percent)

    placed = written(lists.join(connected_components(links), F.col("id") == F.col("node"), "left")
                     .select(*lists.columns, F.coalesce("component", "id").alias("component")), "placed-keys")
    short, long = placed.filter(F.col("members") <= SHORT_LIST), placed.filter(F.col("members") > SHORT_LIST)
    apart = long.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select("key")
    pairs = (short.alias("x").join(short.alias("y"), same_key & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & fit)
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.greatest("x.weight", "y.weight").alias("weight"))
             .union(_long_list_pairs(long.join(apart, "key", "left_semi"), sets, percent)))
    likely = pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight")).filter(F.col("weight") >= COMMON_KEYS).select("a", "b")
    links = _with_links(links, _near(likely, sets, percent), docs, words, percent)

    components = connected_components(links)
    return (signed.join(groups, "hash", "left").join(components, F.col("id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id")))


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document of smallest id of every group of similar ones, with all its columns; rows without an id stay."""
    dropped = similar_documents(docs, words, percent, id_col, text_col).filter("component_id < doc_id").select(F.col("doc_id").alias("dropped_id"))
    # Written first, their size is known: texts are shuffled only if the ids are too many to broadcast.
    dropped = written(dropped, "similar-copies", release=True)
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
