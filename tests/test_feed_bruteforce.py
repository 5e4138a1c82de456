"""Feed jobs against a plain-Python brute force over the same delivered lines."""

import json
import os

import pyarrow.parquet as pq
import pytest

from revlake.sources import feeds, tables



def brute_key(key):
    spaced = "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else " " for c in key.lower())
    return "_".join(spaced.split()) or "field"


def brute_rename(value, path, collisions, seen_keys):
    """The rule as stated: a key is numbered by how many keys before it have its plain name."""
    if isinstance(value, Obj):
        last = dict(value)
        plain = [brute_key(k) for k in last]
        earlier = [plain[:i].count(name) for i, name in enumerate(plain)]
        names = [f"{n}__dup_{e}" if e else n for n, e in zip(plain, earlier)]
        seen_keys.update(last)
        collisions += [(path, k, n) for k, n, e in zip(last, names, earlier) if e]
        return {n: brute_rename(v, f"{path}.{n}", collisions, seen_keys) for n, v in zip(names, last.values())}
    if isinstance(value, list):
        return [brute_rename(v, f"{path}[{i}]", collisions, seen_keys) for i, v in enumerate(value)]
    return value


class Obj(list):
    pass


def brute(folder):
    rows = pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist()
    out = {"kept": {}, "rejected": set(), "blank": set(), "keys": {}, "collisions": set(), "files": {}}
    for r in rows:
        name, no, line = r["file_name"], r["line_no"], r["line"]
        stat = out["files"].setdefault(name, [0, 0, 0, 0])
        stat[0] += 1
        text = line.strip()
        if not text:
            out["blank"].add((name, no))
            stat[1] += 1
            continue
        try:
            parsed = json.loads(text, object_pairs_hook=Obj)
        except ValueError:
            out["rejected"].add((name, no))
            stat[2] += 1
            continue
        stat[3] += 1
        collisions, seen = [], set()
        value = brute_rename(parsed, "$", collisions, seen)
        out["kept"][(name, no)] = json.dumps(value)
        for k in seen:
            out["keys"][k] = out["keys"].get(k, 0) + 1
        out["collisions"].update((name, no, *c) for c in collisions)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), request.param)
    return folder, tables.feed_lines(spark, folder), brute(folder)


def test_scan_and_rejects(case):
    _, lines, expected = case
    assert feeds.line_scan(lines).count() == sum(v[0] - v[1] for v in expected["files"].values())
    got = {(r.file_name, r.line_no) for r in feeds.rejects(lines).collect()}
    assert got == expected["rejected"]


def test_normalized_values(case):
    _, lines, expected = case
    got = {(r.file_name, r.line_no): r.value for r in feeds.normalized_lines(lines).collect()}
    assert got == expected["kept"]


def test_key_reports(case):
    _, lines, expected = case
    keys = {r.raw_key: (r.normalized_key, r.lines) for r in feeds.key_normalization(lines).collect()}
    assert keys == {k: (brute_key(k), n) for k, n in expected["keys"].items()}
    collisions = {tuple(r) for r in feeds.key_collisions(lines).collect()}
    assert collisions == expected["collisions"]


def test_reject_summary(case):
    _, lines, expected = case
    got = {r.file_name: (r.lines, r.blank_lines, r.rejected_lines, r.kept_lines)
           for r in feeds.reject_summary(lines).collect()}
    assert got == {k: tuple(v) for k, v in expected["files"].items()}
