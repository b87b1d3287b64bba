"""Mixing sources to target weights by pivotal dependent rounding.

A source that should fill more or less than it has gets a fractional number of copies per
document. The whole part is taken as it is. The fractions are rounded in duels: of two documents one
hands words to the other until one of them has no copy or a whole one, and who gives is
drawn so that every document keeps its expected copies. Each duel keeps the sum of words,
so a source's total stays at its target.

Duels run in a reduction tree: documents of like size meet in groups of a few hundred, and
the one unfinished document of each group goes up to the next level. In the end a source has
one for each size, and these are rounded from large to small, each handing its remainder on,
so that the total misses its target by about one small document. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
#: Documents that duel in one group, on average.
FAN_IN = 256
#: Size classes per doubling of the size.
CLASSES = 4


def word_count(text: Column) -> Column:
    """The number of runs of other characters than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from a table of (source, source_size), a row for each source.

    Sources in ascending order, NULL last, take the weights in turn and share the sum of all
    sizes by them. A target stops at ``max_copies`` times the source's size, and what it
    leaves is shared by weight among the others until all fit. The windows span all sources,
    never the documents.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(max_copies))
    weighed = sizes.withColumn("weight", weight).withColumn("fills_at", full / F.col("weight"))
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / rest
    return (weighed.withColumn("level", F.when(level <= F.col("fills_at"), level))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(full, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def _chance(seed: int, *columns: Column) -> Column:
    """A number from 0 to below 1 that depends on the columns and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _duel(seed: int):
    """One duel between the open document a and the next one b; ``part * size`` are words.

    a either wins words from b or loses some, as far as one of them gets to no copy or a
    whole one. The odds are inverse to the distances, which keeps each expectation.
    """
    def step(state: Column, new: Column) -> Column:
        a, b = state["open"], new
        held_a, held_b = a["part"] * a["key"]["size"], b["part"] * b["key"]["size"]
        room_a, room_b = a["key"]["size"] - held_a, b["key"]["size"] - held_b
        gain, loss = F.least(room_a, held_b), F.least(held_a, room_b)
        wins = _chance(seed, a["key"], b["key"]) * (gain + loss) < loss
        a_ends = F.when(wins, room_a <= held_b).otherwise(held_a <= room_b)
        extra = F.when(wins == a_ends, 1).otherwise(0)
        total = held_a + held_b
        left = total - F.when(extra == 1, F.when(a_ends, a["key"]["size"]).otherwise(b["key"]["size"])).otherwise(0)
        stays = F.when(a_ends, b["key"]).otherwise(a["key"])
        ended = F.struct(F.when(a_ends, a["key"]).otherwise(b["key"]).alias("key"), extra.alias("extra"))
        kept = F.struct(stays.alias("key"), F.greatest(left / stays["size"], F.lit(0.0)).alias("part"))
        first = a["key"].isNull()
        return F.struct(F.when(first, F.struct(b["key"].alias("key"), b["part"].alias("part"))).otherwise(kept).alias("open"),
                        F.when(first, state["done"]).otherwise(F.concat(state["done"], F.array(ended))).alias("done"))
    return step


def _last_round(units: DataFrame, seed: int) -> DataFrame:
    """Round what is left of each source, from large documents to small ones.

    Each document gets a copy or none, and hands the words that this is short or over to the
    next smaller one. What remains in the end is about the size of the smallest document.
    """
    def step(state: Column, new: Column) -> Column:
        wanted = new["part"] * new["key"]["size"] + state["owed"]
        extra = F.when(_chance(seed, new["key"]) * new["key"]["size"] < wanted, 1).otherwise(0)
        ended = F.struct(new["key"].alias("key"), extra.alias("extra"))
        return F.struct((wanted - extra * new["key"]["size"]).alias("owed"), F.concat(state["done"], F.array(ended)).alias("done"))

    key_type = units.schema["key"].dataType.simpleString()
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast(f"array<struct<key:{key_type},extra:int>>").alias("done"))
    return (units.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("place", "key", "part"))).alias("members"))
            .select("source", F.aggregate("members", start, step).alias("state")).select("source", "state.done"))


def _round(units: DataFrame, groups: list[str], seed: int) -> DataFrame:
    """One level of the tree: per group the unfinished document and the finished ones."""
    key_type = units.schema["key"].dataType.simpleString()
    members = F.sort_array(F.collect_list(F.struct("place", "key", "part")))
    start = F.struct(F.lit(None).cast(f"struct<key:{key_type},part:double>").alias("open"),
                     F.array().cast(f"array<struct<key:{key_type},extra:int>>").alias("done"))
    return (units.groupBy(*groups).agg(members.alias("members"))
            .select(*groups, F.aggregate("members", start, _duel(seed)).alias("state"))
            .select(*groups, "state.open", "state.done"))


def mix_sources(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 1) -> DataFrame:
    """(id, source, text_key, size, rows, source_size, target, copies), one row for each id, source and text.

    ``size`` counts words, and ``rows`` the rows of docs that share the id, source and text. Documents with no words get no copies beyond the whole part.
    Rows that repeat id, source and text share one decision, as one document as large as
    all of them. The same rows and seed always give the same copies.
    """
    work = new_work_dir(spark, "mixture")
    read = lambda name: spark.read.parquet(f"{work}/{name}")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.xxhash64(text_col).alias("text_key"), word_count(F.col(text_col)).alias("size"))
    (sized.groupBy("id", "source", "text_key", "size").agg(F.count(F.lit(1)).alias("rows"))
     .withColumn("class", F.floor(F.log2(F.col("size") * F.col("rows") + 1) * CLASSES).cast("int"))
     .write.parquet(f"{work}/sized"))
    counts = read("sized").groupBy("source", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("size") * F.col("rows")).alias("class_size"))
    counts.write.parquet(f"{work}/classes")
    targets = source_targets(read("classes").groupBy("source").agg(F.sum("class_size").alias("source_size")), weights, max_copies)
    classes = read("classes").join(targets.withColumnRenamed("source", "_source"),
                                   F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    plan = classes.select(F.col("source").alias("_source"), F.col("class").alias("_class"), "n", "source_size", "target",
                          copies.alias("expected"))
    (read("sized").join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class")))
     .select("id", "source", "text_key", "size", "rows", "class", "source_size", "target",
             F.floor("expected").alias("whole"), (F.col("expected") - F.floor("expected")).alias("part"),
             F.pmod(F.xxhash64(F.lit(seed), "id", "text_key"), F.ceil(F.col("n") / FAN_IN)).alias("leaf"))
     .write.parquet(f"{work}/units"))
    units = read("units")
    open_units = units.filter("part > 0 AND size > 0").select(
        "source", "class", "leaf", F.struct("id", "text_key", (F.col("size") * F.col("rows")).alias("size")).alias("key"), "part",
        F.xxhash64(F.lit(seed), "text_key", "id").alias("place"))

    finished, level, more = [], 0, True
    while more:
        more = level == 0 or bool(open_units.filter("leaf > 0").limit(1).count())
        state = _round(open_units, ["source", "class", "leaf"], seed + level) if more else _last_round(open_units, seed)
        state.write.parquet(f"{work}/level-{level}")
        state = read(f"level-{level}")
        finished.append(state.select("source", F.inline("done")))
        if more:
            place = F.col("leaf") - F.col("class").cast("long") * (1 << 40)  # large documents first
            open_units = state.select("source", "class", F.floor(F.col("leaf") / FAN_IN).alias("leaf"), "open.key",
                                      "open.part", place.alias("place"))
        level += 1
    extra = finished[0]
    for part in finished[1:]:
        extra = extra.unionByName(part)
    extra = extra.select(F.col("source").alias("_source"), F.col("key.id").alias("_id"), F.col("key.text_key").alias("_key"), "extra")
    return (units.join(extra, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
                       & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "text_key", "size", "rows", "source_size",
                    "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")))


def apply_mixture(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **options) -> DataFrame:
    """docs with each row as often as the mixture takes it, possibly not at all."""
    copies = mix_sources(spark, docs, id_col, text_col, source_col, **options).filter("copies > 0").select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("text_key").alias("_key"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.xxhash64(text_col).alias("text_key"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
                      & F.col("source").eqNullSafe(F.col("_source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))
