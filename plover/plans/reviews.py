"""Business and review jobs: validation, rankings, locality filters, per-business
statistics and enrichment.

Reviews are the large fact table; one business holds about a tenth of them.
Every per-business aggregate therefore runs as a hash aggregate with partial
(map-side) aggregation, so the hot business is combined inside each task
before the shuffle. Business details are a dimension reduced to one row per
id before any join; joins against a bounded ranked list broadcast that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.validation import star_value
from plover.operators.quarantine import Checked, split_valid
from plover.operators.ranking import dense_index, first_n_per_group, greatest_per_key, top_k
from plover.plans.output import RunOutputs, materialize
from plover.sources.sinks import write_single_file, write_table, write_tsv
from plover.sources.tables import read_table

REVIEW_COLS = ["review_id", "user_id", "business_id", "stars", "review_date"]


def validate_reviews(raw: DataFrame) -> Checked:
    """Typed reviews with 1-5 star ratings; other rows set aside with their raw stars."""
    stars = star_value(F.col("stars"))
    return split_valid(
        raw,
        stars.isNotNull(),
        good_cols=["review_id", "user_id", "business_id", stars.alias("stars"), "review_date"],
        bad_cols=["review_id", "user_id", "business_id", F.col("stars").alias("raw_stars"), "review_date"],
        reason=F.lit("stars missing or not a 1-5 number"),
    )


def valid_reviews(raw: DataFrame) -> DataFrame:
    return validate_reviews(raw).good


def business_per_id(businesses: DataFrame) -> DataFrame:
    """One row per id: the greatest (full_address, categories), nulls lowest."""
    return greatest_per_key(
        businesses.select("business_id", "full_address", "categories"), ["business_id"], ["full_address", "categories"]
    )


def _details_for(ids: DataFrame, businesses: DataFrame) -> DataFrame:
    """Details of a bounded set of ids: the ids are broadcast to filter the scan."""
    return business_per_id(businesses.join(F.broadcast(ids.select("business_id")), "business_id", "left_semi"))


def _rated(raw: DataFrame) -> DataFrame:
    """``business_id, n_valid, avg_stars`` over valid reviews."""
    return valid_reviews(raw).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg("stars").alias("avg_stars")
    )


def _counted(raw: DataFrame) -> DataFrame:
    """``business_id, n_reviews`` over every row, valid or not."""
    return raw.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def top_rated_order() -> list[Column]:
    return [F.desc("avg_stars"), F.asc("business_id")]


def most_reviewed_order() -> list[Column]:
    return [F.desc("n_reviews"), F.asc("business_id")]


def top_rated_businesses(raw: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean stars with no minimum count; ids without details keep nulls."""
    ranked = top_k(_rated(raw).select("business_id", "avg_stars"), top_rated_order(), k)
    details = _details_for(ranked, businesses)
    return (
        ranked.join(F.broadcast(details), "business_id", "left")
        .select("business_id", "full_address", "categories", "avg_stars")
        .orderBy(*top_rated_order())
    )


def most_reviewed_businesses(raw: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Rank by review rows first, then attach details; ids without details drop out."""
    ranked = top_k(_counted(raw), most_reviewed_order(), k)
    details = _details_for(ranked, businesses)
    return (
        ranked.join(F.broadcast(details), "business_id")
        .select("business_id", "full_address", "categories", "n_reviews")
        .orderBy(*most_reviewed_order())
    )


def most_reviewed_join_first(raw: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Drop ids without details first, then rank and keep ``k``."""
    described = _counted(raw).join(businesses.select("business_id").distinct(), "business_id", "left_semi")
    ranked = top_k(described, most_reviewed_order(), k)
    details = _details_for(ranked, businesses)
    return (
        ranked.join(F.broadcast(details), "business_id")
        .select("business_id", "full_address", "categories", "n_reviews")
        .orderBy(*most_reviewed_order())
    )


def ids_with_address_containing(businesses: DataFrame, place: str) -> DataFrame:
    """Ids with any row whose address contains ``place`` (case-sensitive, no word boundary)."""
    return businesses.where(F.col("full_address").contains(place)).select("business_id").distinct()


def ids_with_record_containing(businesses: DataFrame, place: str) -> DataFrame:
    """Ids with any row whose ``id::address::categories`` text contains ``place``."""
    record = F.concat_ws(
        "::",
        F.coalesce(F.col("business_id"), F.lit("")),
        F.coalesce(F.col("full_address"), F.lit("")),
        F.coalesce(F.col("categories"), F.lit("")),
    )
    return businesses.where(record.contains(place)).select("business_id").distinct()


def _reviews_of(raw: DataFrame, ids: DataFrame) -> DataFrame:
    return valid_reviews(raw).join(ids, "business_id", "left_semi").select("user_id", "stars")


def ratings_in_locality(raw: DataFrame, businesses: DataFrame, place: str = "Larkmere") -> DataFrame:
    """Reviewer and stars of every valid review of a business whose address holds ``place``."""
    return _reviews_of(raw, ids_with_address_containing(businesses, place))


def ratings_in_locality_record(raw: DataFrame, businesses: DataFrame, place: str = "Larkmere") -> DataFrame:
    """As :func:`ratings_in_locality`, matching anywhere in the business record."""
    return _reviews_of(raw, ids_with_record_containing(businesses, place))


def business_review_stats(raw: DataFrame) -> DataFrame:
    """All rows, valid rows and mean valid stars per reviewed business."""
    stars = star_value(F.col("stars"))
    return raw.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(stars).alias("n_valid"),
        F.avg(stars).alias("avg_stars"),
    )


def review_count_ranking(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Every reviewed business numbered from 0 by review rows, most first."""
    counts = _counted(raw)
    if n is not None:
        ranked = top_k(counts, most_reviewed_order(), n)
        # n rows at most: numbering them in one window is bounded by the parameter.
        return ranked.withColumn(
            "idx", (F.row_number().over(Window.orderBy(*most_reviewed_order())) - 1).cast("bigint")
        )
    return dense_index(counts, most_reviewed_order()).select("business_id", "n_reviews", "idx")


def business_reviewer_lists(raw: DataFrame) -> DataFrame:
    """Distinct reviewers per business, ascending by code point.

    Pairs are made distinct first (shuffled on both columns, which spreads
    the hot business), so the final gather moves each reviewer id once.
    """
    pairs = raw.select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("reviewers")
    ).select("business_id", "reviewers", F.size("reviewers").cast("bigint").alias("n_reviewers"))


def category_names(categories: Column) -> Column:
    """``List(a, b (c))`` text as its category names; null gives none."""
    inner = F.regexp_replace(F.regexp_replace(categories, r"^List\(", ""), r"\)$", "")
    names = F.transform(F.split(inner, ", "), lambda c: F.trim(c))
    return F.coalesce(F.filter(names, lambda c: c != ""), F.array().cast("array<string>"))


def category_top_rated(raw: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """Per category, the ``k`` best mean ratings; ties to more reviews, then smaller id."""
    rated = _rated(raw)
    details = business_per_id(businesses)
    per_category = details.select("business_id", F.explode(category_names(F.col("categories"))).alias("category"))
    scored = per_category.join(rated, "business_id")
    order = [F.desc("avg_stars"), F.desc("n_valid"), F.asc("business_id")]
    return first_n_per_group(scored, ["category"], order, k, rank_col="rank").select(
        "category", "business_id", F.col("rank").cast("int"), "avg_stars", "n_valid"
    )


def business_star_histogram(raw: DataFrame) -> DataFrame:
    """Valid review count per business and star value."""
    return valid_reviews(raw).groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))


def top_reviewers(raw: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most review rows, with distinct businesses and mean valid stars.

    Aggregated per (user, business) first, so distinct businesses are a plain
    count in the second step and no ``Expand`` doubles the input.
    """
    stars = star_value(F.col("stars"))
    per_pair = raw.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(stars).alias("n_valid"), F.sum(stars).alias("sum_stars")
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_businesses"),
        (F.sum("sum_stars") / F.sum("n_valid")).alias("avg_stars"),
    )
    return top_k(per_user, [F.desc("n_reviews"), F.asc("user_id")], k).select(
        "user_id", F.col("n_reviews").cast("bigint"), F.col("n_businesses").cast("bigint"), "avg_stars"
    )


def approx_distinct_reviewers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per business over all rows."""
    return raw.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_reviewers_est")
    )


def enriched_reviews(raw: DataFrame, businesses: DataFrame) -> DataFrame:
    """Valid reviews with their business details; reviews without details keep nulls.

    The details side is one row per id. Adaptive execution broadcasts it when
    its measured size allows and otherwise splits the hot business's
    partition of the sort-merge join.
    """
    return valid_reviews(raw).join(business_per_id(businesses), "business_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "review_date", "full_address", "categories"
    )


def top_rated_in_locality(raw: DataFrame, businesses: DataFrame, place: str = "Larkmere", k: int = 10) -> DataFrame:
    """Best mean valid stars among businesses whose address holds ``place``."""
    matching = ids_with_address_containing(businesses, place)
    rated = _rated(raw).join(matching, "business_id", "left_semi")
    order = [F.desc("avg_stars"), F.desc("n_valid"), F.asc("business_id")]
    ranked = top_k(rated, order, k)
    details = _details_for(ranked, businesses)
    return (
        ranked.join(F.broadcast(details), "business_id", "left")
        .select("business_id", "full_address", "categories", "avg_stars", "n_valid")
        .orderBy(*order)
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.
# ---------------------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses")


def _set_aside(raw: DataFrame, outputs: RunOutputs) -> None:
    """Store the rejects of a job whose next run replaces its output."""
    validate_reviews(raw).write_rejects(outputs.path("rejected_reviews"), mode="overwrite")


def validate_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed reviews stored as a table; rejects and their count stored beside them."""
    outputs = RunOutputs(spark, "validate_reviews", out)
    checked = validate_reviews(read_table(spark, folder, "reviews"))
    checked.write_rejects(outputs.path("rejected_reviews"))
    rejected = spark.read.parquet(outputs.path("rejected_reviews"))
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).write.parquet(outputs.path("reject_counts"))
    write_table(checked.good, outputs.path("reviews"))
    return spark.read.parquet(outputs.path("reviews"))


def business_per_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_per_id(read_table(spark, folder, "businesses"))


def top_rated_businesses_job(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "top_rated_businesses", out)
    raw, businesses = _tables(spark, folder)
    _set_aside(raw, outputs)
    result = materialize(top_rated_businesses(raw, businesses, k))
    write_single_file(result, outputs.path("top_rated"), top_rated_order(), mode="overwrite")
    return result


def most_reviewed_businesses_job(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "most_reviewed_businesses", out)
    result = materialize(most_reviewed_businesses(*_tables(spark, folder), k))
    write_single_file(result, outputs.path("most_reviewed"), most_reviewed_order())
    return result


def most_reviewed_join_first_job(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "most_reviewed_join_first", out)
    result = materialize(most_reviewed_join_first(*_tables(spark, folder), k))
    write_single_file(result, outputs.path("most_reviewed"), most_reviewed_order())
    return result


def ratings_in_locality_job(
    spark: SparkSession, folder: str, place: str = "Larkmere", out: str | None = None
) -> DataFrame:
    outputs = RunOutputs(spark, "ratings_in_locality", out)
    raw, businesses = _tables(spark, folder)
    _set_aside(raw, outputs)
    result = materialize(ratings_in_locality(raw, businesses, place))
    write_tsv(result, outputs.path("ratings"), mode="overwrite")
    return result


def ratings_in_locality_record_job(spark: SparkSession, folder: str, place: str = "Larkmere") -> DataFrame:
    return ratings_in_locality_record(*_tables(spark, folder), place)


def business_review_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_review_stats(read_table(spark, folder, "reviews"))


def review_count_ranking_job(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    return review_count_ranking(read_table(spark, folder, "reviews"), n)


def business_reviewer_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_reviewer_lists(read_table(spark, folder, "reviews"))


def category_top_rated_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return category_top_rated(*_tables(spark, folder), k)


def business_star_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_star_histogram(read_table(spark, folder, "reviews"))


def top_reviewers_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_reviewers(read_table(spark, folder, "reviews"), k)


def approx_distinct_reviewers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_reviewers(read_table(spark, folder, "reviews"))


def enriched_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Enriched valid reviews stored as a table, rejects set aside."""
    outputs = RunOutputs(spark, "enriched_reviews", out)
    raw, businesses = _tables(spark, folder)
    _set_aside(raw, outputs)
    write_table(enriched_reviews(raw, businesses), outputs.path("enriched_reviews"))
    return spark.read.parquet(outputs.path("enriched_reviews"))


def top_rated_in_locality_job(spark: SparkSession, folder: str, place: str = "Larkmere", k: int = 10) -> DataFrame:
    return top_rated_in_locality(*_tables(spark, folder), place, k)


# Reference SQL (DuckDB dialect) over views ``reviews`` and ``businesses``.
REVIEW_CTE = r"""
valid AS (
  SELECT review_id, user_id, business_id, TRY_CAST(trim(stars) AS DOUBLE) AS stars, review_date
  FROM reviews
  WHERE regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
),
details AS (
  SELECT business_id, full_address, categories FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id
                             ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) = 1
),
counted AS (SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id),
rated AS (SELECT business_id, count(*) AS n_valid, avg(stars) AS avg_stars FROM valid GROUP BY business_id)
"""

VALIDATE_REVIEWS_SQL = f"WITH {REVIEW_CTE} SELECT * FROM valid"

BUSINESS_PER_ID_SQL = f"WITH {REVIEW_CTE} SELECT * FROM details"

TOP_RATED_BUSINESSES_SQL = f"""
WITH {REVIEW_CTE},
ranked AS (SELECT business_id, avg_stars FROM rated ORDER BY avg_stars DESC, business_id LIMIT 10)
SELECT r.business_id, d.full_address, d.categories, r.avg_stars
FROM ranked r LEFT JOIN details d USING (business_id)
ORDER BY r.avg_stars DESC, r.business_id
"""

MOST_REVIEWED_BUSINESSES_SQL = f"""
WITH {REVIEW_CTE},
ranked AS (SELECT * FROM counted ORDER BY n_reviews DESC, business_id LIMIT 10)
SELECT r.business_id, d.full_address, d.categories, r.n_reviews
FROM ranked r JOIN details d USING (business_id)
ORDER BY r.n_reviews DESC, r.business_id
"""

MOST_REVIEWED_JOIN_FIRST_SQL = f"""
WITH {REVIEW_CTE}
SELECT c.business_id, d.full_address, d.categories, c.n_reviews
FROM counted c JOIN details d USING (business_id)
ORDER BY c.n_reviews DESC, c.business_id LIMIT 10
"""

RATINGS_IN_LOCALITY_SQL = f"""
WITH {REVIEW_CTE}
SELECT user_id, stars FROM valid
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Larkmere'))
"""

RATINGS_IN_LOCALITY_RECORD_SQL = f"""
WITH {REVIEW_CTE}
SELECT user_id, stars FROM valid
WHERE business_id IN (
  SELECT business_id FROM businesses
  WHERE contains(coalesce(business_id, '') || '::' || coalesce(full_address, '') || '::' || coalesce(categories, ''),
                 'Larkmere'))
"""

BUSINESS_REVIEW_STATS_SQL = f"""
WITH {REVIEW_CTE}
SELECT c.business_id, c.n_reviews, coalesce(r.n_valid, 0) AS n_valid, r.avg_stars
FROM counted c LEFT JOIN rated r USING (business_id)
"""

REVIEW_COUNT_RANKING_SQL = f"""
WITH {REVIEW_CTE}
SELECT business_id, n_reviews, (row_number() OVER (ORDER BY n_reviews DESC, business_id) - 1) AS idx
FROM counted
"""

BUSINESS_REVIEWER_LISTS_SQL = """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS reviewers, count(DISTINCT user_id) AS n_reviewers
FROM reviews GROUP BY business_id
"""

CATEGORY_TOP_RATED_SQL = f"""
WITH {REVIEW_CTE},
cats AS (
  SELECT business_id,
         unnest(list_filter(list_transform(string_split(
             regexp_replace(regexp_replace(categories, '^List\\(', ''), '\\)$', ''), ', '),
             lambda c: trim(c)), lambda c: c <> '')) AS category
  FROM details WHERE categories IS NOT NULL
),
scored AS (SELECT c.category, r.business_id, r.avg_stars, r.n_valid FROM cats c JOIN rated r USING (business_id))
SELECT category, business_id, rank::INTEGER AS rank, avg_stars, n_valid FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_stars DESC, n_valid DESC, business_id) AS rank
  FROM scored
) WHERE rank <= 3
"""

BUSINESS_STAR_HISTOGRAM_SQL = f"WITH {REVIEW_CTE} SELECT business_id, stars, count(*) AS n FROM valid GROUP BY 1, 2"

TOP_REVIEWERS_SQL = r"""
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(CASE WHEN regexp_full_match(trim(stars), '[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5
                THEN TRY_CAST(trim(stars) AS DOUBLE) END) AS avg_stars
FROM reviews GROUP BY user_id
ORDER BY n_reviews DESC, user_id LIMIT 10
"""

ENRICHED_REVIEWS_SQL = f"""
WITH {REVIEW_CTE}
SELECT v.review_id, v.user_id, v.business_id, v.stars, v.review_date, d.full_address, d.categories
FROM valid v LEFT JOIN details d USING (business_id)
"""

TOP_RATED_IN_LOCALITY_SQL = f"""
WITH {REVIEW_CTE}
SELECT r.business_id, d.full_address, d.categories, r.avg_stars, r.n_valid
FROM rated r LEFT JOIN details d USING (business_id)
WHERE r.business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Larkmere'))
ORDER BY r.avg_stars DESC, r.n_valid DESC, r.business_id LIMIT 10
"""
