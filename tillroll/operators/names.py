"""Pairs of user records whose names are one typing error apart.

Two names that differ by one character added, missing or replaced, or by two
neighbours swapped, become equal when one character is left out of either or
both. Names therefore meet under all their shortened forms. Where the two
characters left out stand tells whether it is one error, so no distance has to
be computed. Only distinct names are compared; users join the pairs afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalized_email, phone_digits, strip_ws


def names_one_error_apart(names: DataFrame) -> DataFrame:
    """``(name, other_name)`` for all pairs in the column ``name`` that are one typing error apart, in both directions."""
    distinct = names.select("name").distinct()
    # Position 0 stands for the whole name.
    places = distinct.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))
    forms = places.select(
        "name", "at", F.when(F.col("at") > 0, F.substring("name", F.col("at"), F.lit(1))).alias("left_out"),
        F.when(F.col("at") == 0, F.col("name")).otherwise(
            F.concat(F.substring("name", F.lit(1), F.greatest(F.col("at") - 1, F.lit(0))),
                     F.substring("name", F.col("at") + 1, F.length("name")))).alias("form"))
    other = forms.select("form", F.col("name").alias("other_name"), F.col("at").alias("other_at"),
                         F.col("left_out").alias("other_left_out"))
    one_longer = (F.col("at") == 0) != (F.col("other_at") == 0)
    replaced = (F.col("at") > 0) & (F.col("at") == F.col("other_at"))
    swapped = (F.col("at") > 0) & (F.col("other_at") > 0) & (F.abs(F.col("at") - F.col("other_at")) == 1) \
        & (F.col("left_out") == F.col("other_left_out"))
    return (forms.join(other, "form").where((F.col("name") != F.col("other_name")) & (one_longer | replaced | swapped))
            .select("name", "other_name").distinct())


def similar_name_customers(users: DataFrame) -> DataFrame:
    """Pairs of users whose full names are one typing error apart and who share no e-mail or phone number.

    Names are compared without surrounding white space and in lower case; users
    who lack one of the two names are left out. The result holds every pair of
    users, so it grows with how often both names occur.
    """
    first, last = (F.lower(strip_ws(c)) for c in ("first_name", "last_name"))
    people = users.where((F.length(first) > 0) & (F.length(last) > 0)).select(
        "user_id", F.concat_ws(" ", first, last).alias("name"), normalized_email("email").alias("email"), phone_digits("phone").alias("phone"))
    others = people.select(*[F.col(c).alias(f"other_{c}") for c in people.columns])
    shared = F.coalesce(F.col("email") == F.col("other_email"), F.lit(False)) \
        | F.coalesce(F.col("phone") == F.col("other_phone"), F.lit(False))
    return (people.join(names_one_error_apart(people), "name").join(others, "other_name")
            .where((F.col("user_id") < F.col("other_user_id")) & ~shared)
            .select("user_id", "other_user_id", "name", "other_name"))
