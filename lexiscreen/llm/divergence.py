"""How the words of one source differ from those of the others, by language.

Terms are counted by way of chunks, the pieces of text between blanks. Chunks
repeat far more than they vary, so each task first counts the chunks of its
documents. Every different chunk of the whole corpus is then taken apart into
terms once, and its terms join the counts that were brought together for it.

A term counts only if enough documents of the language hold it. Several chunks
of a document can hold the same term (``word``, ``Word,``), so their numbers of
documents don't add up. But a chunk in fewer than three documents names them
all by the smallest and the largest, so only those two are kept for each chunk,
and a term's documents are counted exactly from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscreen.llm.workers import releasing
from lexiscreen.operators.detect import sized_broadcast
from lexiscreen.storage import store

#: Runs of letters and of characters outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Documents that a term needs; see the module's text for why it is three.
LEAST_DOCS = 3
#: Probabilities are counted in units of one to this many.
UNIT = 1_000_000_000
#: Bytes of text counted at once in a task.
SLICE_BYTES = 32 << 20

COUNTS = "grp int, chunk string, n long, docs long, low long, high long"


def count_slice(grp: np.ndarray, doc: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """The chunks of some documents: for each group and chunk, occurrences, documents, and the least and greatest of these."""
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split).dictionary_encode()
    size = max(len(words.dictionary), 1)
    # Each document's chunks with their counts, in order of documents.
    pairs, n = np.unique(pc.list_parent_indices(split).to_numpy() * size + words.indices.to_numpy(), return_counts=True)
    row, code = pairs // size, pairs % size
    key = code * (int(grp.max(initial=0)) + 1) + grp[row]
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    last = np.append(first[1:], len(order)) - 1
    sums = np.add.reduceat(n[order], first) if len(first) else n
    columns = [grp[row[order[first]]], sums, last - first + 1, doc[row[order[first]]], doc[row[order[last]]]]
    grps, *figures = [pa.array(c) for c in columns]
    chunks = words.dictionary.take(pa.array(code[order[first]]))
    return pa.RecordBatch.from_arrays([grps.cast(pa.int32()), chunks, *[f.cast(pa.int64()) for f in figures]], ["grp", "chunk", "n", "docs", "low", "high"])


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunk counts of batches of (grp, doc, text), a bounded amount of text at a time."""
    for b in batches:
        grp, doc = b.column(0).to_numpy(), b.column(1).to_numpy()
        ends = np.cumsum(pc.binary_length(b.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < b.num_rows:
            limit = (ends[start - 1] if start else 0) + SLICE_BYTES
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            counted = count_slice(grp[start:end], doc[start:end], b.column(2).slice(start, end - start))
            for part in range(0, counted.num_rows, 100_000):
                yield counted.slice(part, 100_000)
            start = end


def terms_of(chunk: Column) -> Column:
    return F.regexp_extract_all(F.translate(chunk, UPPER, LOWER), F.lit(TERM), F.lit(0))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 and the share of ``count``, plus one for each term, in units; exact at any size."""
    return F.call_function("div", (count.cast("decimal(20,0)") + 1) * UNIT, (total + terms).cast("decimal(20,0)")) + 1


def group_terms(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Occurrences of every term that enough documents of its language hold: lang, grp, term, n."""
    numbered = docs.join(sized_broadcast(groups.select("lang", "source", "grp")), ["lang", "source"])
    texts = numbered.filter("text is not null").select("grp", F.monotonically_increasing_id().alias("doc"), "text")
    counted = texts.mapInArrow(releasing(count_chunks), COUNTS).filter("chunk != ''")
    # Dealt by chunk once, the counts come together as one row for each different chunk.
    summed = counted.repartition("chunk").join(sized_broadcast(groups.select("grp", "lang")), "grp")
    figures = [F.sum("docs").alias("docs"), F.min("low").alias("low"), F.max("high").alias("high")]
    by_source = summed.groupBy("chunk", "lang", "grp").agg(F.sum("n").alias("n"), *figures)
    by_lang = by_source.groupBy("chunk", "lang").agg(F.collect_list(F.struct("grp", "n")).alias("counts"), *figures)
    chunks = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "counts", "docs", "low", "high")).alias("langs"))
    terms = chunks.select("langs", F.explode(terms_of(F.col("chunk"))).alias("term"))
    terms = store(terms.select("term", F.inline("langs")))

    many = F.col("docs") >= LEAST_DOCS
    named = F.when(many | (F.col("low") == F.col("high")), F.array("low")).otherwise(F.array("low", "high"))
    holders = terms.select("lang", "term", many.alias("many"), F.explode(named).alias("doc"))
    holders = holders.groupBy("lang", "term", "doc").agg(F.max("many").alias("many"))
    held = holders.groupBy("lang", "term").agg(F.max("many").alias("many"), F.count(F.lit(1)).alias("docs"))
    kept = sized_broadcast(store(held.filter(F.col("many") | (F.col("docs") >= LEAST_DOCS)).select("lang", "term")))
    return terms.join(kept, ["lang", "term"]).select("lang", "term", F.inline("counts")).groupBy("lang", "grp", "term").agg(F.sum("n").alias("n"))


def compare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the differences between each two sources over the terms of batches of (lang, places, shares, absent).

    A term has a share at the places of the sources that hold it, and the share in ``absent`` at all others.
    """
    for b in batches:
        langs = b.column(0).dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            places, shares, absent = (b.column(c).filter(pc.equal(langs.indices, i)) for c in (1, 2, 3))
            p = np.tile(absent[0].values.to_numpy(), (len(absent), 1))
            p[pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()] = shares.flatten().to_numpy()
            for one in range(p.shape[1]):
                gap = p[:, one, None] - p
                values = (gap * gap // p).sum(axis=0)
                count = len(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * count), pa.array([one] * count, pa.int32()), pa.array(range(count), pa.int32()), pa.array(values)],
                    ["lang", "one", "other", "value"],
                )


def divergence_report(docs: DataFrame, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: which sources, and which terms, set a source apart.

    With p a term's share in one source and q in another, both smoothed, their
    difference is the whole part of (p - q)² / q. Part ``pair`` gives for each
    other source (item) of the language the sum over all terms. Part ``term``
    gives the ``top`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones. Each row is a
    document, whatever its ``doc_id``; other columns are ignored. Equal values
    rank by the item's bytes. A language without terms still has its pairs,
    with value 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    # Places of a language's sources in its arrays of shares.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    number = F.row_number().over(Window.orderBy("lang", "source")) - 1
    groups = store(docs.select("lang", "source").distinct().select("lang", "source", place.alias("place"), number.alias("grp")))
    counts = store(group_terms(docs, groups))

    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = groups.join(counts.groupBy("grp").agg(F.sum("n").alias("total")), "grp", "left").join(terms, "lang", "left")
    totals = totals.fillna(0, ["total", "terms"]).withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    totals = sized_broadcast(store(totals))

    shares = counts.join(totals.drop("lang"), "grp").withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    by_term = shares.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.first("lang_total").alias("lang_total"), F.first("terms").alias("terms"),
        F.collect_list(F.struct("place", "source", "p")).alias("given"),
    )

    # A source that lacks the term has the share of no occurrence.
    absent = totals.filter("terms > 0").withColumn("p", share(F.lit(0), F.col("total"), F.col("terms")))
    absent = absent.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "p"))).alias("absent"))
    terms_shares = by_term.select("lang", F.col("given.place").alias("places"), F.col("given.p").alias("shares"))
    terms_shares = terms_shares.join(F.broadcast(absent.select("lang", F.col("absent.p").alias("absent"))), "lang")
    sums = terms_shares.mapInArrow(releasing(compare_rows), "lang string, one int, other int, value long")
    sums = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    names = totals.select("lang", "source", "place")
    pairs = names.withColumnRenamed("place", "one").join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("other")), "lang")
    pairs = pairs.filter("one != other").join(sums, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = by_term.select("lang", "term", q.alias("q"), F.inline("given")).filter("p > q")
    apart = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
