"""Finding and masking personal data, and the terms that give it away.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.  Other words
can disclose that a text is about such data without holding any.  How strongly a term t
discloses a kind of data c follows from the documents they share: the pointwise mutual
information of c and t, as a share of the information content of c.  It is 1 when every
document with t also has c, and terms from a threshold upwards are masked too.  All work
is done by column expressions; Spark starts no Python workers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.llm.tables import stored
from weiscope.operators.joins import sized_broadcast

MIN_DISCLOSURE = 0.95  # share of a kind's information content that a term may give away
MIN_DOCUMENTS = 20  # documents that a term must share with a kind of data
MIN_TEXTS = 10  # different texts it is found in there
MIN_LETTERS = 3
MATCHES_PER_PART = 300


@dataclass(frozen=True)
class Kind:
    name: str
    marker: str  # every match holds a character of this class; texts without one are skipped
    pattern: str

    def is_valid(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
        if self.name == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        if self.name == "phone":
            return F.length(digits).between(8, 15)
        return F.lit(True)


# The patterns never step back into what they have matched, and start at the beginning of a
# run of characters or where the last match ended (\G), so long texts take linear time.
KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", "[0-9]", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    # Only runs of 16 to 19 digits, from the start to the end of the run.
    Kind("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
NOT_A_LABEL = r"(?!(?<=\[)(?:%s)\])" % "|".join(k.name.upper() for k in KINDS)


def _no_matches() -> Column:
    return F.array().cast("array<struct<value:string,start:int,end:int>>")


def _matches(text: Column, pattern: Column) -> Column:
    """Array of each match's `value`, `start` and `end` in characters, in order."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    sizes = F.zip_with(found, F.slice(between, 1, F.greatest(F.size(found), F.lit(0))), lambda m, gap: F.struct(m.alias("value"), F.length(gap).alias("gap")))

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["end"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(match["value"].alias("value"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    # Adding to an array copies it, so a text with very many matches is done in parts.
    # As the argument of a function, the list is made once and not once per part.
    def parts(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(MATCHES_PER_PART))
        return F.transform(starts, lambda i: F.slice(whole, i, MATCHES_PER_PART))

    def add_part(done: Column, matches: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["end"].alias("end"), _no_matches().alias("spans"))
        return F.concat(done, F.array(F.aggregate(matches, start, add)))

    nothing = F.array(F.struct(F.lit(0).alias("end"), _no_matches().alias("spans")))
    spans = F.aggregate(F.transform(F.array(sizes), parts)[0], nothing, add_part, lambda done: F.flatten(done["spans"]))
    return F.when(F.size(found) > 0, spans).otherwise(_no_matches())


def find_kind(text: Column, kind: Kind) -> Column:
    """The valid matches of one kind of personal data, as `_matches` gives them."""
    spans = F.filter(_matches(text, F.lit(kind.pattern)), lambda m: kind.is_valid(m["value"]))
    marked = F.contains(text, F.lit("@")) if kind.marker == "@" else text.rlike(kind.marker)
    return F.when(marked, spans).otherwise(_no_matches())


def _terms(text: Column) -> Column:
    """The words of a text in lower case, without those inside e-mail addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, KINDS[0].pattern, " ")).otherwise(text)
    return F.split(F.lower(plain), r"[^\p{L}]+")


def disclosing_terms(
    documents: DataFrame,
    min_disclosure: float = MIN_DISCLOSURE,
    min_documents: int = MIN_DOCUMENTS,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Terms that give personal data away: `term`, the `kind` it discloses most, `disclosure`.

    Counts cover all documents: first those with personal data, which show the terms that
    are frequent enough there, then every document that holds one of these terms.  A term
    must also be found in `min_texts` different texts with personal data, because copies of
    a single text say nothing about the term.  Texts are different if their words are;
    addresses, numbers and punctuation do not count.
    """
    names = [k.name for k in KINDS]
    has = {k.name: (F.size(find_kind(F.col("text"), k)) > 0).cast("long") for k in KINDS}
    flagged = documents.select("text", *[c.alias(n) for n, c in has.items()])
    totals = [F.count("*").alias("documents"), *[F.sum(n).alias(n) for n in names]]
    words = _terms(F.col("text"))
    private = stored(
        flagged.where(F.greatest(*names) > 0).select(*names, F.array_distinct(words).alias("terms"), F.xxhash64(words).alias("words")),
        "private",
    )
    number = documents.count()
    of_kind = private.agg(*totals).first()
    candidates = stored(
        private.select(*names, F.explode("terms").alias("term"))
        .where(F.length("term") >= MIN_LETTERS)
        .groupBy("term")
        .agg(*totals)
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "candidates",
    )
    everywhere = (
        documents.select(F.explode(F.array_distinct(words)).alias("term"))
        .join(sized_broadcast(candidates.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )
    shares = []
    for name in names:
        if of_kind[name] and of_kind[name] < number:
            information = F.lit(math.log(number / of_kind[name]))
            mutual = F.log(F.col(name) / F.col("documents")) + information
            enough = F.col(name) >= min_documents
            shares.append(F.struct(F.when(enough, mutual / information).alias("disclosure"), F.lit(name).alias("kind")))
    if not shares:
        return candidates.select("term", F.lit("").alias("kind"), F.lit(0.0).alias("disclosure")).limit(0)
    disclosing = stored(
        candidates.join(everywhere, "term")
        .select("term", F.array_max(F.array(*shares)).alias("most"))
        .select("term", "most.kind", "most.disclosure")
        .where(F.col("disclosure") >= min_disclosure),
        "disclosing",
    )
    in_texts = (
        private.select("words", F.explode("terms").alias("term"))
        .join(sized_broadcast(disclosing.select("term")), "term", "left_semi")
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("texts"))
    )
    return disclosing.join(in_texts.where(F.col("texts") >= min_texts), "term", "left_semi")


def _with_own_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `_terms`, a pattern of the disclosing terms that each text holds, or null."""
    if terms.isEmpty():
        return documents.withColumn("_terms", F.lit(None).cast("string"))
    own = (
        documents.select("doc_id", F.xxhash64("text").alias("_text"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
        .join(sized_broadcast(terms.select("term")), "term")
        .groupBy("doc_id", "_text")
        .agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("_terms"))
        .select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_own"), F.format_string(r"(?iu)(?<!\p{L})(?:%s)(?!\p{L})", "_terms").alias("_terms"))
    )
    same = documents["doc_id"].eqNullSafe(own["_doc"]) & (F.xxhash64(documents["text"]) == own["_own"])
    return documents.join(sized_broadcast(own), same, "left").drop("_doc", "_own")


def find_personal_data(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """The personal data in every text, one row per document.

    `documents` needs `doc_id` and `text`; other columns are ignored.  Returns `doc_id` and
    an array of matches (`value`, `start`, `end` in characters, the end exclusive) for each
    kind and for `term`, the words of `terms` (by default those that `disclosing_terms`
    finds).  Null and empty texts have no matches, and repeated rows are searched alike.
    """
    light = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = _with_own_terms(light, stored(disclosing_terms(light), "terms") if terms is None else terms)
    own = F.when(F.col("_terms").isNotNull(), _matches(F.col("text"), F.col("_terms"))).otherwise(_no_matches())
    return marked.select("doc_id", *[find_kind(F.col("text"), k).alias(k.name) for k in KINDS], own.alias("term"))


def _masked(text: Column, pattern: Column, label: Callable[[Column], Column]) -> Column:
    """The text with `label`, an expression of the match, in place of each match."""
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, found, lambda gap, m: F.concat(gap, F.coalesce(label(m), F.lit("")))), "")


def mask_personal_data(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Replace personal data in `text` by its kind, as in [EMAIL], and remove disclosing terms.

    All rows and columns come back; a null text stays null.  Columns named `_terms`, `_doc`
    or `_own` are not supported.
    """
    marked = _with_own_terms(documents, stored(disclosing_terms(documents), "terms") if terms is None else terms)
    for kind in KINDS:
        label = lambda m, kind=kind: F.when(m.isNotNull() & kind.is_valid(m), F.lit(f"[{kind.name.upper()}]")).otherwise(m)
        masked = _masked(F.col("text"), F.lit(kind.pattern), label)
        marked = marked.withColumn("text", F.when(F.col("text").rlike(kind.pattern), masked).otherwise(F.col("text")))
    # Terms come last: they can be part of an address, which is not found without them.
    own = F.concat(F.lit(NOT_A_LABEL), F.col("_terms"))
    text = F.when(F.col("_terms").isNotNull(), F.regexp_replace("text", own, "[...]")).otherwise(F.col("text"))
    return marked.withColumn("text", text).drop("_terms")
