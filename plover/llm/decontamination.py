"""Find texts that quote benchmark items, and take the quoted words out.

The items' word windows are few and travel to every task as a hash set. Each text is
scanned once: the hash of every window is looked up, and a hit is confirmed on the words
themselves. Only hits and one row per text are shuffled. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Items with more text than this are joined by a shuffle instead of a copy in every task.
BROADCAST_BYTES = 32 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAKS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    # Splitting at single spaces takes half the time of a pattern.
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BREAKS, LOWER + " " * len(BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(code, quoted, quoted_items): each different window of the items' words, and the items that hold it."""
    found = items.select(F.col(item).cast("string").alias("item"), normal_words(F.col(text)).alias("words"))
    found = found.where("item is not null and size(words) > 0").withColumn("length", F.least(F.lit(window), F.size("words")))
    found = found.select("item", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    found = found.select("item", F.slice("words", F.col("at"), F.col("length")).alias("quoted"))
    found = found.groupBy("quoted").agg(F.array_sort(F.collect_set("item")).alias("quoted_items"))
    return found.select(F.xxhash64("quoted").alias("code"), "quoted", "quoted_items")


def mark_benchmark_quotes(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Tell which words of each text belong to a window of ``window`` words that an item holds too.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z equals
    a-z. An item with fewer words is one shorter window. Adds ``n_words``, ``n_hit`` (words
    inside any such window), ``quoted_items`` (ids as text, in order), ``contaminated``
    (whether a word is hit) and ``kept_text`` (the text without hit words and what follows
    them up to the next word). Columns of ``docs`` with these names are replaced.

    A null text has no words and stays null; an item without words or id is never quoted.
    Repeated rows are judged alike, repeated items count once. Without items nothing is hit.
    """
    added = ["n_words", "n_hit", "quoted_items", "contaminated", "kept_text"]
    columns = [c for c in docs.columns if c.lower() not in added]
    windows = item_windows(items, item, item_text, window)
    size, *_ = items.agg(F.sum(F.octet_length(item_text))).first()
    lengths = sorted(row[0] for row in windows.select(F.size("quoted")).distinct().collect())
    if (size or 0) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)

    # Plain positions stand for the input's columns, so that no name can clash. Place 0 of
    # every text carries its columns; its key is its number, which meets no window's words.
    scanned = docs.select(F.col(f"`{text}`").alias("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    scanned = scanned.withColumns({"row": F.monotonically_increasing_id(), "words": normal_words(F.col("text"))})
    scanned = scanned.withColumn("n_words", F.size("words")).withColumn("at", F.explode(F.sequence(F.lit(0), "n_words")))
    first = F.col("at") == 0
    if len(lengths) > 1:
        scanned = scanned.withColumn("length", F.explode(F.array([F.lit(n) for n in lengths])))
        first = first & (F.col("length") == lengths[0])
    else:
        scanned = scanned.withColumn("length", F.lit(lengths[0] if lengths else window))
    scanned = scanned.where(first | ((F.col("at") > 0) & (F.col("at") + F.col("length") <= F.col("n_words") + 1)))
    here = F.slice("words", F.greatest("at", F.lit(1)), F.col("length"))
    scanned = scanned.withColumn("key", F.when(first, F.xxhash64("row")).otherwise(F.xxhash64(here)))
    met = scanned.join(windows, F.col("key") == F.col("code"), "left").where(first | (here == F.col("quoted")))
    # The partition number is only known at run time. This keeps Spark from merging the step into
    # the aggregation, which would then copy the whole text for each of its hits.
    carries = first & (F.spark_partition_id() >= 0)
    carried = ["text", "n_words", *[f"c{i}" for i in range(len(columns))]]
    met = met.select(
        "row",
        F.when(F.col("at") > 0, F.struct("at", "length")).alias("hit"),
        F.when(F.col("at") > 0, F.col("quoted_items")).alias("quoted_items"),
        *[F.when(carries, F.col(c)).alias(c) for c in carried],
    )
    judged = met.groupBy("row").agg(
        F.collect_set("hit").alias("hits"),
        F.collect_set("quoted_items").alias("quoted_items"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carried],
    )
    places = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1))))
    judged = judged.withColumn("places", places)
    return judged.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)],
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("quoted_items"))).alias("quoted_items"),
        (F.size("places") > 0).alias("contaminated"),
        F.when(F.size("places") == 0, F.col("text")).otherwise(text_without(F.col("text"), F.col("places"))).alias("kept_text"),
    )


def text_without(text: Column, places: Column) -> Column:
    """Leave out the words at ``places`` (from 1), each with what follows it up to the next word."""
    words, gaps = F.regexp_extract_all(text, F.lit(WORD), 0), F.split(text, WORD, -1)
    units = F.zip_with(words, F.slice(gaps, F.lit(2), F.size(words)), lambda word, gap: F.concat(word, gap))
    units = F.transform(units, lambda unit, i: F.struct((i + 1).alias("at"), unit.alias("unit")))
    marks = F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(None).cast("string").alias("unit")))
    # Once sorted, the mark of a word comes right before the word.
    merged = F.sort_array(F.concat(marks, units))
    before = F.concat(F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("unit"))), merged)
    kept = F.zip_with(merged, before, lambda unit, mark: F.when(mark["unit"].isNotNull() | (mark["at"] != unit["at"]), unit["unit"]))
    return F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, ""))
