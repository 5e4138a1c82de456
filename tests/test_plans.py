"""Physical plans: no Python in the marts, pruned scans, bounded top-k."""

from revlake.plans import mart_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_on_the_jvm(spark, sf0001):
    for job in (mart_jobs.fact_product_overall, mart_jobs.fact_seller_reviews,
                mart_jobs.fact_top_helpful_reviews, mart_jobs.fact_rating_distribution):
        text = plan_text(job(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text


def test_day_filter_and_columns_reach_the_scan(spark, sf0001):
    df = mart_jobs.fact_product_reviews(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in text
    assert "images" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_helpful_reviews_limits_before_the_shuffle(spark, sf0001):
    df = mart_jobs.fact_top_helpful_reviews(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_only_returned_marts_are_sorted(spark, sf0001):
    from revlake.operators import marts
    from revlake.plans.inputs import DailyInputs

    totals = DailyInputs(spark, sf0001).totals
    for name in ("fact_product_reviews", "fact_seller_reviews"):
        assert "rangepartitioning" not in plan_text(marts.build_mart(name, totals, None))
        assert "rangepartitioning" in plan_text(getattr(mart_jobs, name)(spark, sf0001))


def test_snapshot_diff_shuffles_snapshot_rows_once(spark, sf0001):
    from revlake.plans import report_jobs

    text = plan_text(report_jobs.snapshot_diff_reviews(spark, sf0001))
    assert text.count("Exchange hashpartitioning(user_id") == 1


def test_overall_mart_hash_aggregates_before_text_maxima(spark, sf0001):
    text = plan_text(mart_jobs.fact_product_overall(spark, sf0001))
    assert "HashAggregate(keys=[parent_asin" in text
    first_sort_aggregate = text.find("SortAggregate")
    # The sort-based aggregate sits above (is printed before) the hash pre-aggregation.
    assert first_sort_aggregate < text.find("HashAggregate(keys=[parent_asin")


def test_merge_reads_stored_version_without_a_shuffle(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from revlake.operators import history
    from revlake.sources import tables

    source = tables.review_snapshots(spark, sf0001)
    first = history.merge_reviews(None, source.filter(F.col("run_date") == "2026-09-01"), "2026-09-01")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (first.write.bucketBy(buckets, *history.REVIEW_KEY).sortBy(*history.REVIEW_KEY)
     .option("path", f"{scratch_dir}/v0").saveAsTable("plan_test_reviews_v0"))
    merged = history.merge_reviews(spark.table("plan_test_reviews_v0"),
                                   source.filter(F.col("run_date") == "2026-10-15"), "2026-10-15")
    text = merged._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1
    spark.sql("DROP TABLE plan_test_reviews_v0")


def test_reviews_are_added_up_before_the_product_join(spark, sf0001):
    for job in (mart_jobs.fact_product_reviews, mart_jobs.fact_review_quality, mart_jobs.fact_seller_reviews):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        reviews_side = plan[plan.index("Join LeftOuter"):]
        assert reviews_side.split("\n")[1].lstrip(" :+-").startswith("Aggregate [parent_asin")
