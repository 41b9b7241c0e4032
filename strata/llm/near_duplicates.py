"""Near-duplicate documents: a similarity join on the Jaccard measure of their word n-grams, exact for every pair.

The join is a product of the document by n-gram incidence matrix with its transpose, worked out only where a pair can
reach the bound:

1. Count in how many documents each n-gram stands. Linked documents share all but a small share of their n-grams, so
   a document with more n-grams of its own than that can't have a partner and is done.
2. Documents with equal n-gram sets form classes; one of each goes on.
3. Of a document's n-grams in order of frequency, the first few must hold one of any partner's first few. Documents
   that share such an n-gram, with sizes that allow the bound, are candidates.
4. Blocks of candidate pairs are multiplied: the overlaps are counted for a whole Arrow batch of sparse rows.

Candidates are first compared with one leader per n-gram, the document with the fewest n-grams of its own, which unites
large groups of near copies along few pairs. Where a leading n-gram still stands in several components, the documents
on its list are compared with each other, so no link between components is missed. Long lists are multiplied in square blocks of bounded size;
a block returns one link for each document that it joins to others, not all pairs.

Words are runs of characters other than ASCII white space, with A to Z in lower case. A document with fewer than n words has all of them as its only
n-gram. Null and wordless texts have no n-grams and no links. Rows with a null key are not linked either; rows with one key are each a document. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, stored
from strata.llm.flat_text import mixed, text_chunks, window_hashes, window_starts, words
from strata.llm.hash_exchange import NO_KEY, PART_BYTES, bucket_of, by_group, joined, key_column, pack_short, part_count
from strata.sources.workspace import temporary_dir

BLOCK_DOCUMENTS = 500
SHORT_LIST = 50
COLUMNS = 8192


def text_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, one text after the other; and the offsets of the texts."""
    found = words(texts, lower=True)
    sizes = np.diff(found.first)
    at = window_starts(found.first, n)
    hashes, owner = window_hashes(found.hashes, n)[at], np.repeat(np.arange(len(sizes)), np.maximum(sizes - n + 1, 0))
    for size in range(1, n):  # shorter texts are one n-gram as a whole
        short_texts = np.flatnonzero(sizes == size)
        if len(short_texts):
            hashes = np.concatenate((hashes, mixed(window_hashes(found.hashes, size)[found.first[short_texts]] + np.uint64(size))))
            owner = np.concatenate((owner, short_texts))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def _part_ngrams(texts: pa.ChunkedArray, n: int, parts: int) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """The distinct n-grams of a part of the documents in order, how many of its documents hold each, and for each bucket where its own stand.

    Equal texts in any order give equal answers, so what a bucket says about them needs no hashes."""
    found = np.concatenate([np.empty(0, dtype=np.uint64), *(text_ngrams(some, n)[0] for _, some in text_chunks(texts))])
    ngrams, counts = np.unique(found, return_counts=True)
    return ngrams, counts, dict(by_group(bucket_of(ngrams, parts)))


def _dealt(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add the part of each document, and tell how many there are. Equal texts share a part, which then handles their n-grams only once; if they
    fill more than a few parts, they are spread over as many as they need."""
    copies = stored(docs.groupBy(F.xxhash64("text").alias("hash")).agg(F.sum(F.octet_length("text")).alias("bytes")), "copies")
    parts = part_count(copies.agg(F.sum("bytes")).first()[0] or 0)
    many = copies.where(F.col("bytes") > 4 * PART_BYTES).select("hash", F.ceil(F.col("bytes") / PART_BYTES).alias("spread"))  # one row for each four parts at most
    spread = docs.withColumn("hash", F.xxhash64("text")).join(F.broadcast(many), "hash", "left")
    place = F.pmod("hash", F.lit(parts)) + F.coalesce(F.pmod(F.xxhash64("key"), F.col("spread")), F.lit(0))
    return spread.select("key", "text", F.pmod(place, F.lit(parts)).alias("part")), parts


def measured_documents(df: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """A number, key and count of n-grams of every document; those that may have a partner also have a digest of their n-grams and, once in a part for equal
    ones, the n-grams themselves, the first few by frequency, and how many stand in no other document.

    Documents are dealt into parts and n-grams into buckets. A part sends each bucket its n-grams, and gets back a rough
    scale of their frequency, one byte for each."""
    docs = df.select(key_column(key).alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    dealt, parts = _dealt(docs)
    by_part = dealt.groupBy("part")

    def send(table: pa.Table) -> pa.Table:
        ngrams, counts, buckets = _part_ngrams(table["text"], n, parts)
        rows = [(b, pack_short(ngrams[at]), np.minimum(counts[at], 65_535).astype("<u2").tobytes()) for b, at in buckets.items()]
        part = pa.array([table["part"][0].as_py()] * len(rows), pa.int64())
        return pa.table({"part": part, "bucket": pa.array([r[0] for r in rows], pa.int32()), "hashes": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        packed = table["hashes"].to_pylist()
        _, which = np.unique(np.frombuffer(b"".join(packed), dtype="<u4"), return_inverse=True)
        total = np.bincount(which, weights=joined(table["counts"], "<u2"))
        level = np.minimum(255, 8 * np.log2(total)).astype(np.uint8)[which]
        ends = np.cumsum([len(p) // 4 for p in packed])
        levels = [level[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
        return pa.table({"part": table["part"], "bucket": table["bucket"], "levels": pa.array(levels, pa.binary())})

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        known, _, buckets = _part_ngrams(left["text"], n, parts)
        levels = np.zeros(len(known), dtype=np.uint8)
        for bucket, packed in zip(right["bucket"].to_pylist(), right["levels"].to_pylist(), strict=True):
            levels[buckets[bucket]] = np.frombuffer(packed, dtype=np.uint8)
        out: dict[str, list] = {c: [] for c in ("size", "digest", "own", "ngrams", "leading")}
        seen: set[tuple[int, int]] = set()
        has_key = left["key"].to_numpy() != NO_KEY
        for start, texts in text_chunks(left["text"]):
            hashes, first = text_ngrams(texts, n)
            level = levels[np.searchsorted(known, hashes)]
            alone = np.diff(np.concatenate(([0], np.cumsum(level == 0)))[first])
            for a, b, own, named in zip(first[:-1].tolist(), first[1:].tolist(), alone.tolist(), has_key[start : start + len(texts)].tolist(), strict=True):
                spare = (b - a) - -(-(b - a) * percent // 100)  # n-grams that a partner may lack
                some = named and b > a and own <= spare
                digest = int(mixed(hashes[a:b]).sum().view(np.int64)) if some else None
                new = some and (b - a, digest) not in seen
                seen.add((b - a, digest))
                out["size"].append(b - a)
                out["own"].append(own)
                out["digest"].append(digest)
                out["ngrams"].append(hashes[a:b].tobytes() if new else None)
                out["leading"].append(hashes[a:b][np.lexsort((hashes[a:b], level[a:b]))[own : spare + 1]].view(np.int64) if new else None)
        kinds = {"size": pa.int64(), "digest": pa.int64(), "own": pa.int64(), "ngrams": pa.binary(), "leading": pa.list_(pa.int64())}
        row = (left["part"][0].as_py() << 32) + np.arange(len(left)) if len(left) else np.empty(0, dtype=np.int64)
        return pa.table({"row": pa.array(row, pa.int64()), "key": left["key"].cast(pa.int64()), **{c: pa.array(v, kinds[c]) for c, v in out.items()}})

    sent = by_part.applyInArrow(send, "part bigint, bucket int, hashes binary, counts binary")
    levels = sent.groupBy("bucket").applyInArrow(count, "part bigint, bucket int, levels binary")
    return by_part.cogroup(levels.groupBy("part")).applyInArrow(measure, "row bigint, key bigint, size bigint, digest bigint, own bigint, ngrams binary, leading array<bigint>")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared n-grams of each pair: entries that stand in a pair's row of both sparse blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512)
            sides = []
            for side in ("ngrams_a", "ngrams_b"):
                packed = rows.column(side).to_pylist()
                sides.append((np.repeat(np.arange(len(packed)), [len(p) // 8 for p in packed]), np.frombuffer(b"".join(packed), dtype="<u8")))
            row, column = (np.concatenate(x) for x in zip(*sides, strict=True))
            order = np.lexsort((column, row))
            row, column = row[order], column[order]
            both = (row[1:] == row[:-1]) & (column[1:] == column[:-1])
            shared = np.bincount(row[1:][both], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([*rows.select(["a", "b", "size_a", "size_b"]).columns, pa.array(shared.astype(np.int64))], names=["a", "b", "size_a", "size_b", "shared"])


def _links(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that reach the bound.

    The pairs are stored first, so that Spark knows their size and only moves the n-grams of documents that take part."""
    pairs = stored(pairs, "pairs")
    side = lambda name: documents.select(F.col("row").alias(name), F.col("size").alias(f"size_{name}"), F.col("ngrams").alias(f"ngrams_{name}"))
    both = pairs.join(side("a"), "a").join(side("b").join(pairs.select("b"), "b", "left_semi"), "b").select("a", "b", "size_a", "size_b", "ngrams_a", "ngrams_b")
    counted = both.mapInArrow(_overlaps, "a bigint, b bigint, size_a bigint, size_b bigint, shared bigint")
    return counted.where(F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * percent).select("a", "b")


def _multiply(table: pa.Table, percent: int) -> pa.Table:
    """Links among the documents of one block, as a star around the smallest number of each group that they join.

    The rows of the sparse incidence matrix are multiplied with each other in slices of columns, which adds up the overlaps."""
    keys, packed = table["row"].to_numpy(), table["ngrams"].to_pylist()
    sizes = np.array([len(p) // 8 for p in packed])
    ngrams, column = np.unique(np.frombuffer(b"".join(packed), dtype="<u8"), return_inverse=True)
    row = np.repeat(np.arange(len(keys)), sizes)
    shared = np.bincount(column, minlength=len(ngrams)) > 1  # others add nothing to an overlap
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(keys), len(keys)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(keys), COLUMNS), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.float64)
    linked = overlap * 100 >= (sizes[:, None] + sizes - overlap) * percent
    np.fill_diagonal(linked, True)
    group = np.argsort(np.argsort(keys))
    while True:  # the least rank that links lead to
        least = np.where(linked, group, len(keys)).min(axis=1)
        least = least[np.argsort(keys)][least]
        if (least == group).all():
            break
        group = least
    first = np.sort(keys)[group]
    joins = first != keys
    return pa.table({"a": keys[joins], "b": first[joins]})


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _links_between(leading: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links between components: of the documents on one n-gram's list (columns ngram, row, size and component), enough to join whatever is linked.

    Short lists give pairs, each of which is compared once. Long ones are dealt into sides, and every two sides are multiplied as one block."""
    lists = leading.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows"))
    # n-grams of one passage lead the same documents; one of them is enough
    lists = stored(lists.where("low < high").groupBy("n", "rows").agg(F.min("ngram").alias("ngram")), "lists")
    placed = leading.join(lists.select("ngram", "n"), "ngram")
    side = lambda name: placed.where(F.col("n") <= SHORT_LIST).select("ngram", F.col("row").alias(name), F.col("size").alias(f"size_{name}"), F.col("component").alias(f"component_{name}"))
    pairs = side("a").join(side("b"), "ngram").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & _sizes_fit(F.col("size_a"), F.col("size_b"), percent))
    few = _links(pairs.select("a", "b").distinct(), documents, percent)
    sides = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    dealt = placed.where(F.col("n") > SHORT_LIST).withColumn("side", F.pmod(F.xxhash64("row"), sides).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))  # every pair of sides meets in one block
    dealt = stored(dealt.select("ngram", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "row"), "blocks")
    blocks = dealt.join(documents.select("row", "ngrams"), "row")
    return few.unionByName(blocks.groupBy("ngram", "low", "high").applyInArrow(lambda table: _multiply(table, percent), "a bigint, b bigint"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", *, n: int = 5, percent: int = 80) -> DataFrame:
    """Key, n_shingles and component_id (the smallest key that links lead to, the row's own included) of each row.

    Two documents are linked if their sets of n-grams have a Jaccard similarity of at least `percent` hundredths."""
    spark = df.sparkSession
    with temporary_dir(spark, "ngrams") as folder:
        measured = measured_documents(df, key, text, n, percent)
        measured.write.parquet(folder)
        measured = spark.read.schema(measured.schema).parquet(folder)
        classes = _class_components(measured, percent)
        sizes = stored(measured.select("key", "size", "digest"), "sizes")
    return sizes.join(classes, ["digest", "size"], "left").select(
        F.nullif("key", F.lit(NO_KEY)).alias(key), F.col("size").alias("n_shingles"), F.nullif(F.coalesce("first", "key"), F.lit(NO_KEY)).alias("component_id")
    )


def _class_components(measured: DataFrame, percent: int) -> DataFrame:
    """For each class of equal documents (digest and size), the smallest key that links lead to."""
    possible = measured.where("digest is not null")
    first = F.min(F.when(F.col("ngrams").isNotNull(), F.col("row"))).alias("row")
    classes = stored(possible.groupBy("digest", "size").agg(F.min("key").alias("key"), first), "classes")
    leading = stored(measured.join(classes.select("row"), "row", "left_semi").select("row", "size", "own", F.explode("leading").alias("ngram")), "leading")
    leaders = leading.groupBy("ngram").agg(F.min(F.struct("own", "row", "size")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    stars = leading.join(leaders, "ngram").where((F.col("row") != F.col("leader.row")) & _sizes_fit(F.col("size"), F.col("leader.size"), percent))
    # each document meets the leader with which it shares the most
    stars = stars.groupBy("row", F.col("leader.row").alias("leader")).count().groupBy("row").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b"))
    compared = measured.where("ngrams is not null")
    near = stored(_links(stars.select(F.col("row").alias("a"), "b"), compared, percent), "links")
    joined_up = connected_components(near).withColumnRenamed("node", "row")
    placed = leading.join(joined_up, "row", "left").withColumn("component", F.coalesce("component", "row"))
    more = _links_between(placed.select("ngram", "row", "size", "component"), compared, percent)
    components = connected_components(near.unionByName(more)).withColumnRenamed("node", "row")
    classes = classes.join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    names = classes.groupBy("component").agg(F.min("key").alias("first"))
    return stored(classes.join(names, "component").select("digest", "size", "first"), "classes")
