"""How far the word use of a corpus's sources differs, by language.

Texts that are found more than once are counted once: identical texts of a language are
collapsed to one row that knows how many documents of each source hold it, and every count
taken from the text is multiplied by that.  Sources are then compared by the shares of the
terms that are frequent enough in their language.  Most sources lack most terms, so the
comparison starts from what two sources without any term would differ by, and corrects it
for the terms that one of them has.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weiscope.llm.tables import stored
from weiscope.llm.word_ids import small_slices

MIN_DOCUMENTS = 30
SMOOTHING = 5  # added to each term's count
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 50
COUNTS_AT_ONCE = 500_000  # counts that a task gathers before it passes them on
TERMS_PER_BLOCK = 5_000

_NOT_IN_TERMS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TERM_BYTES = bytes.maketrans(bytes(range(0x41, 0x5B)) + _NOT_IN_TERMS, bytes(range(0x61, 0x7B)) + b" " * len(_NOT_IN_TERMS))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of characters beyond ASCII, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split(b" ")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of every term by language and source."""
    documents: dict[tuple, Counter] = defaultdict(Counter)
    occurrences: dict[tuple, Counter] = defaultdict(Counter)

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = list(counts)
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(map(documents[lang, source].__getitem__, terms), pa.int64()),
                pa.array(counts.values(), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "documents", "count"])
        documents.clear()
        occurrences.clear()

    for batch in batches:
        for piece in small_slices(batch):
            for row in piece.to_pylist():
                terms = [t for t in terms_of(row["text"]) if t]
                for group in row["sources"]:
                    key, copies = (row["lang"], group["source"]), group["copies"]
                    if copies == 1:
                        documents[key].update(set(terms))
                        occurrences[key].update(terms)
                    else:
                        for term, count in Counter(terms).items():
                            documents[key][term] += copies
                            occurrences[key][term] += copies * count
            if sum(map(len, occurrences.values())) > COUNTS_AT_ONCE:
                yield from gathered()
    yield from gathered()


def collapsed_texts(documents: DataFrame) -> DataFrame:
    """One row per `lang` and different `text`, with the number of copies in each source.

    `sources` is an array of (source, copies).  Only digests are shuffled to count copies, and
    each task drops its own copies before a text is shuffled.
    """
    keyed = documents.select("lang", "source", "text", F.sha2("text", 256).alias("digest"))
    copies = (
        keyed.groupBy("lang", "digest", "source")
        .agg(F.count("*").alias("copies"))
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    )
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARE_UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    part = (SHARE_UNIT * (count + SMOOTHING).cast("decimal(20,0)")).cast("decimal(38,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return 1 + ((part - part % whole) / whole).cast("long")


def _block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Corrections to the distances between a language's sources, for one block of terms.

    Rows without a term give the share of an absent term in each source.
    """
    absent = block[block.term.isna()].sort_values("source")
    sources, base = absent.source.tolist(), absent.share.to_numpy()
    found = block[block.term.notna()]
    columns, terms = pd.factorize(found.term)
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[np.searchsorted(np.array(sources, dtype=object), found.source.to_numpy()), columns] = found.share
    rows = []
    for i, source in enumerate(sources):
        apart = np.abs(shares - shares[i]).sum(axis=1) - len(terms) * np.abs(base - base[i])
        rows.append(pd.DataFrame({"lang": block.lang.iloc[0], "source": source, "item": sources, "value": apart}))
    return pd.concat(rows)


def divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their words.

    `documents` needs `text`, `lang` and `source`; a null counts as empty, and other columns are
    ignored.  A language keeps the terms found in `min_documents` of its documents, repeated
    ones included.  Returns, per `lang` and `source`, ranked rows with an `item` and a `value`:

    - part `pair`: every other source of the language, by the sum over all kept terms of the
      difference of their shares (0 if there is none);
    - part `term`: the `top_terms` terms whose share in the source exceeds that in the language most.

    A share is in units of 1/SHARE_UNIT and smoothed.  Sources without any text take part.
    """
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = collapsed_texts(named).mapInArrow(_count_terms, "lang string, source string, term string, documents long, count long")
    by_term = Window.partitionBy("lang", "term")
    # Dealt by term once, the rows are in place for the sums of each source and of the language.
    counts = stored(
        found.repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
        .withColumn("in_lang", F.sum("count").over(by_term))
        .withColumn("in_documents", F.sum("documents").over(by_term))
        .where(F.col("in_documents") >= min_documents)
        .select("lang", "source", "term", "count", "in_lang"),
        "counts",
    )
    kept = counts.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(
        named.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
        .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)),
        "groups",
    )
    shares = stored(
        counts.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("usual"),
            F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_PER_BLOCK)).alias("block"),
        ),
        "shares",
    )
    of_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where(F.col("share") > F.col("usual")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    best = terms.withColumn("rank", F.row_number().over(of_source)).where(F.col("rank") <= top_terms)

    blocks = groups.where(F.col("terms") > 0).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("terms") / TERMS_PER_BLOCK) - 1)).alias("block"),
    )
    corrections = (
        blocks.unionByName(shares.drop("usual"))
        .groupBy("lang", "block")
        .applyInPandas(_block_distances, "lang string, source string, item string, value long")
    )
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    plain = groups.join(other, "lang").select("lang", "source", "item", (F.col("terms") * F.abs(F.col("absent") - F.col("other_absent"))).alias("value"))
    pairs = (
        plain.unionByName(corrections)
        .where(F.col("source") != F.col("item"))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    return pairs.withColumn("rank", F.row_number().over(of_source)).unionByName(best)
