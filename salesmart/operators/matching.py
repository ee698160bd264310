"""Finding the same people in two systems although keys and names are misspelt.

Two texts that differ by one missing, wrong or swapped character become equal
when the right character is left out of each.  So records are compared only if
their keys agree after leaving out at most one character, and their names
agree in their first or last two letters: one slip cannot change both ends.
Candidates stay few however many records there are, since nothing is compared
within a whole block of similar names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

NAME_END = 2


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def _one_left_out(text: Column) -> Column:
    """The text, and the text without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _slips(one: Column, other: Column) -> Column:
    """0 for equal texts, 1 if one character is missing, wrong or swapped with the next, else 2 or more."""
    distance = F.levenshtein(one, other)
    letters = [F.array_sort(F.split(text, "")) for text in (one, other)]
    return F.when((distance == 2) & (F.length(one) == F.length(other)) & (letters[0] == letters[1]), 1).otherwise(distance)


def _people(rows: DataFrame, id_col: str, prefix: str) -> DataFrame:
    return rows.select(c(id_col).alias(f"{prefix}_id"), _plain(c("key")).alias(f"{prefix}_key"), _plain(c("name")).alias(f"{prefix}_name"))


def _signatures(people: DataFrame, prefix: str) -> DataFrame:
    """One row per way in which a record can agree with another: a hash, and the record's id without its texts."""
    name = c(f"{prefix}_name")
    ends = F.array(F.concat(F.lit("^"), F.left(name, F.lit(NAME_END))), F.concat(F.right(name, F.lit(NAME_END)), F.lit("$")))
    rows = people.select(f"{prefix}_id", F.explode(_one_left_out(c(f"{prefix}_key"))).alias("_key"), ends.alias("_ends"))
    rows = rows.select(f"{prefix}_id", "_key", F.explode("_ends").alias("_end")).dropna(subset=["_key", "_end"])
    return rows.select(f"{prefix}_id", F.xxhash64("_key", "_end").alias("_signature"))


def match_people(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer behind each contact: ``contact_id`` and ``matched_id``, NULL if there is none.

    Contacts have ``contact_id``, ``key`` and ``name``, customers
    ``customer_id``, ``key`` and ``name``.  Key and name may each hold one
    slip; case and surrounding blanks do not matter.  The customer with the
    fewest slips is taken; a contact that fits two equally well has none.
    Records without key or name match nothing.
    """
    ours, theirs = _people(contacts, "contact_id", "a"), _people(customers, "customer_id", "b")
    # Only ids travel with the many signatures; the texts join the few pairs that share one.
    # They are far more than the records that Spark judges a table's size by, so they are never broadcast.
    pairs = _signatures(ours, "a").join(_signatures(theirs, "b").hint("merge"), "_signature").select("a_id", "b_id").distinct()
    pairs = pairs.join(ours, "a_id").join(theirs.withColumnRenamed("b_id", "_id"), c("b_id").eqNullSafe(c("_id")))
    pairs = pairs.select("a_id", "b_id", _slips(c("a_key"), c("b_key")).alias("in_key"), _slips(c("a_name"), c("b_name")).alias("in_name"))
    # The least and the greatest id with the fewest slips are the same if only one customer has them.
    close = pairs.where("in_key <= 1 and in_name <= 1").withColumn("slips", c("in_key") + c("in_name"))
    best = close.groupBy("a_id").agg(F.min(F.struct("slips", "b_id")).alias("low"), F.min(F.struct("slips", -c("b_id"))).alias("high"))
    found = best.select(c("a_id").alias("contact_id"), F.when(c("low.b_id") == -c("high.col2"), c("low.b_id")).alias("matched_id"))
    return contacts.select("contact_id").join(found, "contact_id", "left")
