import gzip
import os
from revlake.sources import feeds

# Lines made up for the test, with untidy and colliding keys.
CASES = [
    ('{" Item Weight ": "Two Oz"}', '{"item_weight": "Two Oz"}'),
    ('{"A b": 1, "a-b": 2, "A_B": 3}', '{"a_b": 1, "a_b__dup_1": 2, "a_b__dup_2": 3}'),
    ('{"???": 1, "": 2}', '{"field": 1, "field__dup_1": 2}'),
    ('{"Größe": "é", "2nd Size": null}', '{"gr_e": "\\u00e9", "2nd_size": null}'),
    ('{"X": {"X": 1}, "L": [{"K 1": true}, [{"K 1": 2}]]}',
     '{"x": {"x": 1}, "l": [{"k_1": true}, [{"k_1": 2}]]}'),
    ('{"a": 1, "a": 2}', '{"a": 2}'),
    ('{"a__dup_1": 1}', '{"a_dup_1": 1}'),
    ('[{"A": 1}]', '[{"a": 1}]'),
    ("42", "42"),
    ("null", "null"),
    ('{"a": NaN}', '{"a": NaN}'),
    ('{"a": 1e16, "b": 0.00001, "c": 3.0, "d": 12345678901234567890123}',
     '{"a": 1e+16, "b": 1e-05, "c": 3.0, "d": 12345678901234567890123}'),
]
REJECTS = ["{bad", "{'a': 1}", '{"a": 1} x', '{"a" 1}']


def _delivery(spark, lines):
    rows = [("reviews", "reviews/f.jsonl.gz", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def test_scan_reject_and_normalize_on_spark(spark):
    lines = ["  " + CASES[0][0] + "\r", "", " \t ", REJECTS[0], CASES[1][0], REJECTS[2]]
    df = _delivery(spark, lines)
    assert feeds.line_scan(df).count() == 4
    rejected = {r.line_no: r.line for r in feeds.rejects(df).collect()}
    assert rejected == {4: REJECTS[0], 6: REJECTS[2]}
    values = {r.line_no: r.value for r in feeds.normalized_lines(df).collect()}
    assert values == {1: CASES[0][1], 5: CASES[1][1]}
    summary = feeds.reject_summary(df).first()
    assert (summary.lines, summary.blank_lines, summary.rejected_lines, summary.kept_lines) == (6, 2, 2, 2)
    assert summary.reject_rate == 0.5


def test_key_reports(spark):
    df = _delivery(spark, [CASES[1][0], '{"A b": {"A b": 1}}'])
    keys = {(r.raw_key, r.normalized_key): r.lines for r in feeds.key_normalization(df).collect()}
    assert keys == {("A b", "a_b"): 2, ("a-b", "a_b"): 1, ("A_B", "a_b"): 1}
    collisions = feeds.key_collisions(df).collect()
    assert [(c.path, c.raw_key, c.output_key) for c in collisions] == [
        ("$", "a-b", "a_b__dup_1"), ("$", "A_B", "a_b__dup_2")]


def test_gzip_files_round_trip(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "reviews")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "part-1.jsonl.gz"), "wt", encoding="utf-8") as fh:
        fh.write('{"A": 1}\n\n{bad\r\n[1, 2]\n')
    lines = feeds.read_delivery(spark, os.path.join(scratch_dir, "landing"))
    got = sorted((r.feed, r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("reviews", "reviews/part-1.jsonl.gz", 1, '{"A": 1}'),
                   ("reviews", "reviews/part-1.jsonl.gz", 2, ""),
                   ("reviews", "reviews/part-1.jsonl.gz", 3, "{bad\r"),
                   ("reviews", "reviews/part-1.jsonl.gz", 4, "[1, 2]")]
    raw = os.path.join(scratch_dir, "raw")
    feeds.write_raw(feeds.normalized_lines(lines), raw)
    stored = sorted(r.value for r in feeds.read_raw(spark, raw).collect())
    assert stored == ['[1, 2]', '{"a": 1}']
    feeds.write_raw(feeds.normalized_lines(lines), raw)
    assert feeds.read_raw(spark, raw).count() == 2


def test_schema_inference_rules(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    values = ['{"a": 1, "b": null, "c": [], "d": {"z": 1, "y": true}}', '{"a": 2.5, "e": "x"}',
              '[{"a": 3}]', '7']
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(raw)
    schema = {f.name: f.dataType.simpleString() for f in feeds.infer_records(spark, raw).schema.fields}
    assert schema == {"_corrupt_record": "string", "a": "double", "b": "string", "c": "array<string>",
                      "d": "struct<y:boolean,z:bigint>", "e": "string"}
