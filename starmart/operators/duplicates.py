"""Customers stored under several keys, found despite typing differences.

Two texts one letter apart agree before or after their middle. Customers that could match
therefore share a hash of two such halves, or of one and the phone number, and only they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.groups import linked_groups


def _plain(text: str) -> Column:
    """Lower case without white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"(?U)\s+", ""), F.lit(""))


def _letterless(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{L}", "")


def _halves(text: Column) -> Column:
    """Hashes of both halves of a text, cut as for a text of its own length and as for one that is a letter shorter.

    Texts that are equal or one letter apart have one in common: the length of the shorter says
    where both are cut, and the letter lies on one side.
    """
    size = F.char_length(text)

    def cut(shorter: int) -> list[Column]:
        length = size - shorter
        half = F.floor(length / 2).cast("int")
        sides = F.substring(text, F.lit(1), half), F.substring(text, size - (length - half) + 1, length - half)
        return [F.xxhash64(F.lit(side), length, _letterless(text), part) for side, part in enumerate(sides)]

    return F.array(*cut(0), *cut(1))


def agree(one: str, other: str) -> Column:
    """Whether two texts are equal or one letter apart: added, dropped or replaced by another letter."""
    a, b = F.col(one), F.col(other)
    return (a == b) | ((F.levenshtein(a, b, 1) == 1) & (_letterless(a) == _letterless(b)))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Give every customer the lowest key of all that are the same one, and how many those are.

    ``customers`` has one row per ``customer_key``, with ``customer_name``, ``customer_address`` and
    ``customer_phone``. Two match if at least two of these agree: names and addresses without regard
    to case and white space and with one letter wrong at most, phones by their digits. What is
    missing agrees with nothing. Matches chain.

    Customers that agree exactly are compared as one, so that a customer stored very often costs
    no more than once.
    """
    known = customers.select(
        "customer_key", _plain("customer_name").alias("name"), _plain("customer_address").alias("address"), F.nullif(F.regexp_replace("customer_phone", "[^0-9]", ""), F.lit("")).alias("phone")
    )
    filled = sum(F.col(c).isNotNull().cast("int") for c in ("name", "address", "phone"))
    forms = known.where(filled >= 2).groupBy("name", "address", "phone").agg(F.min("customer_key").alias("id")).checkpoint()
    names, addresses = _halves(F.col("name")), _halves(F.col("address"))
    with_phone = lambda halves: F.when(F.col("phone").isNotNull(), F.transform(halves, lambda half: F.xxhash64("phone", half)))
    both = F.flatten(F.transform(names, lambda one: F.transform(addresses, lambda other: F.xxhash64(one, other))))
    lists = [F.when(F.col("name").isNotNull(), with_phone(names)), F.when(F.col("address").isNotNull(), with_phone(addresses)), F.when(F.col("name").isNotNull() & F.col("address").isNotNull(), both)]
    keys = F.array_distinct(F.concat(*[F.coalesce(found, F.array().cast("array<bigint>")) for found in lists]))
    keyed = forms.select("*", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    keyed = keyed.join(shared, "key", "left_semi")
    other = keyed.toDF(*[f"other_{c}" if c != "key" else c for c in keyed.columns])
    same = [agree("name", "other_name"), agree("address", "other_address"), F.col("phone") == F.col("other_phone")]
    matches = sum(F.coalesce(one, F.lit(False)).cast("int") for one in same)
    linked = linked_groups(keyed.join(other, "key").where("id < other_id").where(matches >= 2).select(F.col("id").alias("a"), F.col("other_id").alias("b")))

    fields = ["name", "address", "phone"]
    mains = forms.join(linked, "id", "left").select(*fields, F.coalesce("main", "id").alias("main"))
    same_form = [F.col(f"k.{c}").eqNullSafe(F.col(f"m.{c}")) for c in fields]
    found = known.alias("k").join(mains.alias("m"), same_form[0] & same_form[1] & same_form[2], "left")
    found = found.select("customer_key", F.coalesce("main", "customer_key").alias("main_customer_key"))
    counts = found.groupBy("main_customer_key").agg(F.count(F.lit(1)).alias("key_count"))
    return found.join(counts, "main_customer_key").select("customer_key", "main_customer_key", "key_count")
