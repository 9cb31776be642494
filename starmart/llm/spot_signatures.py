"""Document fingerprints from the content words that follow anchor words.

Anchors are common words, which are frequent in prose and rare in navigation or tables, and
half of all other words, chosen by their own hash, so that texts of any kind, language and
length have them. The next two words after an anchor that aren't common form a chain, and the set
of a text's chains is its fingerprint: an edit changes only the chains it touches. Texts are
compared by Jaccard similarity where the sizes of their fingerprints leave a chance.
Everything here is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that are frequent in English, German, French and Spanish prose.
ANCHORS = (
    "the of and to a in is it that for on with as was by be this are from at or an "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les et en du de une un que est pour dans par sur pas au avec "
    "el los las y se del por con no una para al su"
).split()


def with_signatures(frame: DataFrame, text: str, into: str) -> DataFrame:
    """Add the sorted distinct hashes of a text's chains; a text of too few words for any has one, of all its words.

    The start of a text counts as an anchor.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    content = F.transform("_words", lambda word: F.when(~word.isin(ANCHORS), word))  # null for common words
    led = lambda word, place: F.when(word.isNotNull(), F.struct(word.alias("word"), F.get("_content", place - 1).isNull().alias("led")))
    after = lambda place, step: F.get("_content", place + step)["word"]
    anchored = lambda word, place: word["led"] | (F.hash(after(place, -1)).bitwiseAND(1) == 0)
    chain = lambda word, place: F.when(anchored(word, place) & after(place, 1).isNotNull(), F.hash(word["word"], after(place, 1)))
    found = frame.withColumn("_words", words).withColumn("_content", content)
    found = found.withColumn("_content", F.array_compact(F.transform("_content", led)))
    found = found.withColumn(into, F.array_sort(F.array_distinct(F.array_compact(F.transform("_content", chain)))))
    return found.withColumn(into, F.when(F.size(into) > 0, F.col(into)).otherwise(F.array(F.hash("_words")))).drop("_words", "_content")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets. Sets whose sizes rule out ``least`` aren't intersected and count as 0."""
    smaller, larger = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return F.when(smaller >= least * larger, common / (smaller + larger - common)).otherwise(0.0)


def written(signatures: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(signatures.cast("array<string>"), " ")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``fingerprint`` of every text of ``docs`` (``doc_id``, ``text``).

    Null counts as empty. Equal texts have equal fingerprints.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = with_signatures(texts, "text", "found")
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), written(F.col("found")).alias("fingerprint"))
