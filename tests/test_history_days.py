"""New deliveries in the columns of a stored history, against a plain reading of each line."""

import datetime as dt
import json
import math
from revlake.plans import history
from revlake.sources import snapshots

NUMBER_TEXTS = [("12", 12.0), ('" 4.50 "', 4.5), ('"007"', None), ('"NaN"', None), ("NaN", math.nan), ("true", None),
                ("[1]", None), ('"1e999"', None), ("null", None), ('"on request"', None), ("-0.5e1", -5.0)]


def test_odd_values_take_their_columns_types(spark, scratch_dir):
    # Made up for the test: numbers as text, free-form fields, arrays of records and bare values.
    store = f"{scratch_dir}/products"
    schema = ("title string, price double, rating_number long, review_time timestamp, verified boolean, "
              "details struct<material: string>")
    day_one = [("old", 1.0, 2, None, True, ("silk",))]
    snapshots.write_day(spark.createDataFrame(day_one, schema), store, "2026-01-01")
    lines = ['{"Title": {"a": [1, "é"]}, "price": %s}' % text for text, _ in NUMBER_TEXTS]
    lines += ['[{"title": "x", "rating number": 12.0}, 7, {"title": 3.50, "rating number": 12.5}]', "[]", "9", "{bad",
              '{"title": "t", "timestamp": 1700000000123, "verified": false, "details": {"material": "wool", "Fit": 1}}']
    rows = [("meta_data", "f", k, line) for k, line in enumerate(lines)] + [("reviews", "f", 0, "{}")]
    delivery = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")
    for _ in range(2):
        table = history.append_delivery(spark, delivery, "meta_data", store, "2026-01-02", "odd_products")
    found = table.collect()
    assert {name: kind for name, kind in table.dtypes if name in ("title", "price", "details")} == {
        "title": "string", "price": "double", "details": "struct<material:string>"}
    assert [tuple(r)[:6] for r in found if r.run_date == "2026-01-01"] == [("old", 1.0, 2, None, True, ("silk",))]
    new = [r for r in found if r.run_date == "2026-01-02"]
    assert sorted(map(repr, (r.price for r in new if r.title == '{"a": [1, "\\u00e9"]}'))) == sorted(
        repr(value) for _, value in NUMBER_TEXTS)
    assert {(r.title, r.rating_number) for r in new if not r.title.startswith("{")} == {("x", 12), ("3.5", None), ("t", None)}
    last = next(r for r in new if r.title == "t")
    assert (last.verified, last.details.material, last.other_fields) == (
        False, "wool", {"details": '{"material": "wool", "fit": 1}'})
    assert last.review_time.astimezone(dt.timezone.utc).timestamp() == 1700000000.123
