"""Employers of stored contacts, found by company names in their headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Legal forms that a headline leaves out.
LEGAL_FORMS = ("inc", "llc", "ltd", "gmbh", "co")


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case: runs of letters and numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def company_names(companies: DataFrame) -> DataFrame:
    """(employer, companyId) per distinct company name, without legal forms at its end; the least id counts."""
    name = F.array_join(plain_words(F.col("companyName")), " ")
    name = F.regexp_replace(name, f"( ({'|'.join(LEGAL_FORMS)}))+$", "")
    named = companies.select(name.alias("employer"), "companyId").where("employer != ''")
    return named.groupBy("employer").agg(F.min("companyId").alias("companyId"))


def find_employers(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """(profileLink, employer, companyId) for contacts whose headline names a company; the longest name wins.

    Headlines are cut into all word sequences as long as some company name, so
    that names are found by an equi-join instead of a search of every headline
    for every company.
    """
    names = company_names(companies)
    # At most as many numbers as the longest name has words.
    sizes = [r[0] for r in names.select(F.size(F.split("employer", " "))).distinct().collect()]
    words = F.col("words")

    def sequences(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.transform(starts, lambda start: F.array_join(F.slice(words, start, n), " "))

    fitting = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.size(words))
    headlines = contacts.where("profileLink IS NOT NULL AND occupation IS NOT NULL").select("profileLink", "occupation")
    named = headlines.distinct().select("profileLink", plain_words(F.col("occupation")).alias("words"))
    named = named.select("profileLink", F.explode(F.flatten(F.transform(fitting, sequences))).alias("employer"))
    best = F.min(F.struct(-F.length("employer"), "employer", "companyId"))
    found = named.join(names, "employer").groupBy("profileLink").agg(best.alias("best"))
    return found.select("profileLink", "best.employer", "best.companyId")


def fill_company_ids(contacts: DataFrame, found: DataFrame) -> DataFrame:
    """``contacts`` with the company id from ``found`` where they have none."""
    ids = found.select("profileLink", F.col("companyId").alias("found_id"))
    filled = contacts.join(ids, "profileLink", "left").withColumn("companyId", F.coalesce("companyId", "found_id"))
    return filled.select(contacts.columns)
