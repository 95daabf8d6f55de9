"""Finding people who are registered under several customer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.components import components
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import StarSchema

#: Stands for any one character of a name.
ANY = "\0"
#: Records at one birthday or address up to which their names are compared within one task.
CROWD = 5_000


def _tidy(column: str) -> Column:
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def _names(customers: DataFrame) -> DataFrame:
    """The name of each record, in each ``place`` that two records of one person can agree on."""
    street, city = _tidy("streetaddress"), _tidy("city")
    address = F.concat(F.length(street).cast("string"), F.lit(" "), street, city)
    name = F.concat(_tidy("givenname"), F.lit(" "), _tidy("surname"))
    places = F.explode(F.array(F.concat(F.lit("born "), F.col("birthday").cast("string")), F.concat(F.lit("lives "), address)))
    return customers.select("customerkey", name.alias("name"), places.alias("place")).where("name IS NOT NULL AND place IS NOT NULL")


def name_parts(names: DataFrame) -> DataFrame:
    """Twelve parts of each name, such that of two names at most two edits apart one has an ``own`` part that the other has too.

    The shorter name is cut into three parts of its own.  Two edits leave one of them whole: the first, the last, or the
    middle one moved by at most one character.  The other name gives what it has in these places, for each length that the
    shorter one can have.
    """
    size, parts = F.length("name"), []
    for longer in range(3):
        short = size - longer
        first, last = F.floor(short / 3).cast("int"), F.floor(short * 2 / 3).cast("int")
        cuts = [(1, F.lit(0), first, longer == 0), (3, last + longer, short - last, longer == 0)]
        cuts += [(2, first + moved, last - first, longer == moved == 0) for moved in range(longer - 1, 2)]
        parts += [F.struct(short.alias("short"), F.lit(part).alias("part"), F.substring("name", start + 1, length).alias("text"), F.lit(own).alias("own"))
                  for part, start, length, own in cuts]
    return names.select("*", F.inline(F.array(*parts)))


def compared_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the keys of all names at most two edits apart in a place; no place may be crowded.

    Names are moved once, by place.  They are cut and compared where they then are.
    """
    together = names.groupBy("place").agg(F.collect_set(F.struct("name", "customerkey")).alias("near")).where(F.size("near") > 1)
    record = F.struct("name", "customerkey")
    alike = name_parts(together.select("place", F.inline("near"))).groupBy("place", "short", "part", "text").agg(
        F.collect_list(F.when(F.col("own"), record)).alias("own"), F.collect_list(record).alias("every")).where("size(own) > 0 AND size(every) > 1")
    pairs = alike.select("every", F.explode("own").alias("x")).select("x", F.explode("every").alias("y"))
    return pairs.where("x.customerkey <> y.customerkey AND levenshtein(x.name, y.name, 2) >= 0").select(
        F.col("x.customerkey").alias("a"), F.col("y.customerkey").alias("b"))


def similar_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all names at most two edits apart; ``names`` has place, name and a key for both, once each.

    No two names are compared.  Each gives forms of itself, with up to two of its characters left out or standing for any
    other.  Where names share a form, all of them are linked to one, so a crowded place costs as much as many quiet ones.
    A form is only shared by names that are close enough:

    * two characters open in both: two replaced;
    * one left out in both: one removed and one inserted;
    * one open in both, and one left out in the longer names: one replaced, one inserted.  Two longer names can be
      three edits apart, so all are linked to a shorter one;
    * nothing changed in one name, two left out in the longer ones: two inserted, linked in the same way.
    """
    size = F.length("name")
    near = names.select("place", F.explode(F.sequence(size - 2, size + 2)).alias("size")).groupBy("place", "size").count().where("count > 1")
    crowded = names.withColumn("size", size).join(near, ["place", "size"], "left_semi")
    cut = crowded.select("*", F.explode(F.sequence(F.lit(1), "size")).alias("i")).select("*", F.explode(F.sequence("i", "size")).alias("j"))
    before, after = F.expr("substring(name, 1, i - 1)"), F.expr("substring(name, j + 1)")
    between, open_ = F.expr("substring(name, i + 1, j - i - 1)"), F.lit(ANY)

    def form(kind: str, centre: bool, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.concat(*parts).alias("text"), F.lit(centre).alias("centre"))

    one = [form("one out", True, before, after), form("open", True, before, open_, after)]
    two = [form("two open", True, before, open_, between, open_, after), form("open", False, before, open_, between, after),
           form("open", False, before, between, open_, after), form("whole", False, before, between, after)]
    forms = F.when(F.col("j") > F.col("i"), F.array(*two)).when(F.col("i") == 1, F.array(*one, form("whole", True, F.col("name")))).otherwise(F.array(*one))
    found = cut.select("place", "key", F.explode(forms).alias("form")).select(
        F.xxhash64("place", "form.kind", "form.text").alias("h1"), F.xxhash64("form.text", "form.kind", "place").alias("h2"), "key", "form.centre")
    centre = F.min(F.when(F.col("centre"), F.col("key"))).over(Window.partitionBy("h1", "h2"))
    return found.select(F.col("key").alias("a"), centre.alias("b")).where("a <> b").distinct()


def customer_identity_groups(customers: DataFrame, crowd: int = CROWD) -> DataFrame:
    """For each customer key, the smallest key of the same person and how many keys that person has.

    Records belong together if their names are at most two edits apart and they agree on the birthday or the address, in
    lower case and without outer white space; so do records that others connect.  A missing value agrees with nothing.
    Where more than ``crowd`` records share a birthday or an address, links are found without comparing names.
    """
    shared_folder(customers.sparkSession)  # a local session gets its checkpoint folder here
    names = _names(customers)
    crowded = F.broadcast(names.groupBy("place").count().where(F.col("count") > crowd).select("place").checkpoint())  # few, as each stands for many records
    busy = names.join(crowded, "place", "left_semi")
    firsts = busy.groupBy("place", "name").agg(F.min("customerkey").alias("key")).checkpoint()
    equal = busy.join(firsts, ["place", "name"]).select(F.col("customerkey").alias("a"), F.col("key").alias("b")).where("a <> b")
    compared = compared_names(names.join(crowded, "place", "left_anti"))
    people = components(compared.unionByName(equal).unionByName(similar_names(firsts)))
    keys = customers.select("customerkey").distinct().join(people.withColumnRenamed("node", "customerkey"), "customerkey", "left")
    keys = keys.select("customerkey", F.coalesce("component", "customerkey").alias("person_key"))
    return keys.join(keys.groupBy("person_key").agg(F.count("*").alias("key_count")), "person_key").select("customerkey", "person_key", "key_count")


def run_customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return customer_identity_groups(StarSchema(spark, folder).customers)
