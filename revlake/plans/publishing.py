"""Build all marts, test them, and publish them together or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import marts
from revlake.plans.ingest import Lake
from revlake.plans.inputs import DailyInputs
from revlake.session import materialize, new_work_dir

KEY = "parent_asin"
# The columns whose values no two rows of a mart share.
MART_KEYS = {
    "fact_product_reviews": (KEY, "product_title"), "fact_product_overall": (KEY,),
    "fact_product_sentiment": (KEY, "product_title"), "fact_helpful_products": (KEY, "product_title"),
    "fact_review_quality": (KEY,), "fact_seller_reviews": ("seller",), "fact_rating_distribution": ("rating",),
}
COUNTING_MARTS = ("fact_product_overall", "fact_review_quality", "fact_seller_reviews")
TOP_REVIEWS = "fact_top_helpful_reviews"
MOST_TOP_REVIEWS = 10


class FailedTests(Exception):
    """Blocking tests found failures; `report` holds every test's result."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"no mart was published: {', '.join(failed)}")
        self.report = report


def build(spark: SparkSession, inputs: DailyInputs, lake: Lake) -> dict[str, str]:
    """Write every mart of the day into a new folder of the lake; nothing is published."""
    totals, version = materialize(inputs.totals), new_work_dir(spark, "build").rsplit("/", 1)[-1]
    folders = {}
    for name in marts.MART_NAMES:
        folders[name] = f"{lake.mart(name)}/{version}"
        marts.build_mart(name, totals, inputs.joined).write.parquet(folders[name])
    return folders


def _test(rows: DataFrame, failures: Column, model: str, test: str, blocking: bool) -> DataFrame:
    found = F.coalesce(failures, F.lit(0)).cast("long").alias("failures")
    return rows.agg(found).select(
        F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(blocking).alias("blocking"), "failures")


def _repeated(table: DataFrame, key: tuple[str, ...], model: str, blocking: bool) -> DataFrame:
    return _test(table.groupBy(*key).count(), F.count_if(F.col("count") > 1), model, "key_repeated", blocking)


def run_tests(inputs: DailyInputs, built: dict[str, DataFrame]) -> DataFrame:
    """One row per test: model, test, whether failures block publishing, and their number."""
    reviews, products = inputs.stg_reviews.select(KEY), inputs.stg_meta.select(KEY)
    known = products.filter(f"{KEY} IS NOT NULL")
    tests = [
        _test(reviews, F.count_if(F.col(KEY).isNull()), "stg_reviews", "key_missing", False),
        _test(products, F.count_if(F.col(KEY).isNull()), "stg_meta", "key_missing", False),
        _repeated(known, (KEY,), "stg_meta", False),
        _test(reviews.filter(f"{KEY} IS NOT NULL").groupBy(KEY).count().join(known, KEY, "left_anti"),
              F.sum("count"), "stg_reviews", "product_missing", False),
        _test(built[TOP_REVIEWS].groupBy("product_title").count(), F.count_if(F.col("count") > MOST_TOP_REVIEWS),
              TOP_REVIEWS, "over_ten", True),
    ]
    tests += [_repeated(built[name], key, name, True) for name, key in MART_KEYS.items()]
    joined = inputs.joined.count()
    tests += [_test(built[name], F.abs(F.coalesce(F.sum("total_reviews"), F.lit(0)) - joined), name,
                    "total_mismatch", True) for name in COUNTING_MARTS]
    report = tests[0]
    for test in tests[1:]:
        report = report.unionByName(test)
    return materialize(report)


def _folder(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    details = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first()
    return details["data_type"]


def _point(spark: SparkSession, table: str, folder: str | None) -> None:
    """Let the table show a folder; the folders themselves stay as they are."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if folder is not None:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def publish(spark: SparkSession, folders: dict[str, str]) -> None:
    """Point all tables to their new folders. If one can't be, all show their old ones again."""
    before = {table: _folder(spark, table) for table in folders}
    try:
        for table, folder in folders.items():
            _point(spark, table, folder)
    except Exception:
        for table, folder in before.items():
            _point(spark, table, folder)
        raise


def refresh_test_publish(spark: SparkSession, inputs: DailyInputs, lake: Lake) -> DataFrame:
    """Build, test and publish the marts of the day and return the tests' results.

    If a blocking test has failures, the published marts stay as they were and FailedTests is raised.
    """
    folders = build(spark, inputs, lake)
    report = run_tests(inputs, {name: spark.read.parquet(folder) for name, folder in folders.items()})
    failed = report.filter("blocking AND failures > 0").collect()
    if failed:
        raise FailedTests(report, [f"{row['test']} of {row['model']}" for row in failed])
    publish(spark, folders)
    return report
