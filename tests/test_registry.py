"""Registry CSV reading and cleaning."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from fleetvitals.operators import registry
from fleetvitals.plans import loads
from fleetvitals.plans.storage import RegistryTable
from fleetvitals.sources.registry_csv import MissingOriginColumn, read_registry_csv

NOW = datetime(2026, 2, 10, tzinfo=timezone.utc)

HEADER = "origin,dealer_name,dealer_group,oem_brand,region,state,platform_version,is_active,tags\n"
# Made-up dealers: a pasted duplicate with '//', an http:// origin, a quoted name with a
# comma, an accented name, a missing origin and assorted is_active spellings.
FULL = HEADER + "\n".join([
    "https://a.example,Alpha,G1,\"Brisa, Multi\",West,CA,3.10,TRUE,tier1",
    "https://b.example/,Beta,G1,Brisa,West,CA,3.2,no,",
    "https://a.example//,Alpha Again,G2,Brisa,West,CA,3.3,yes,",
    "http://c.example,Çelik,,Valcor,East,NY,3.1,N/A,",
    ",Nobody,,,,,,true,",
    " https://d.example,Delta,G3,Valcor,East,NY,3.4,0,",
    "HTTPS://E.EXAMPLE,Echo,G3,Valcor,East,NY,3.5,,",
]) + "\n"


@pytest.fixture()
def csv_dir(workdir):
    path = os.path.join(workdir, "dealers_full.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(FULL)
    return path


def test_reader_keeps_text_and_file_order(spark, csv_dir):
    rows = read_registry_csv(spark, csv_dir).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 8))
    assert rows[0]["platform_version"] == "3.10"
    assert rows[0]["oem_brand"] == "Brisa, Multi"
    assert rows[5]["origin"] == " https://d.example"
    assert {r["file_name"] for r in rows} == {"dealers_full.csv"}


def test_reader_numbers_lines_per_file(spark, workdir):
    for name, n in (("one.csv", 3), ("two.csv", 5)):
        with open(os.path.join(workdir, name), "w") as fh:
            fh.write(HEADER + "".join(f"https://{name}-{i}.example,N,,,,,,true,\n" for i in range(n)))
    rows = read_registry_csv(spark, [os.path.join(workdir, "one.csv"), os.path.join(workdir, "two.csv")]).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["origin"]))
    assert sorted(by_file["two.csv"]) == [(i + 1, f"https://two.csv-{i}.example") for i in range(5)]


def test_reader_requires_an_origin_column(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("site,dealer_name\nhttps://x.example,X\n")
    with pytest.raises(MissingOriginColumn):
        read_registry_csv(spark, path)


def test_audit_counts_prefix_problems_and_duplicates(spark, csv_dir):
    out = {r["issue"]: r for r in registry.audit_registry(read_registry_csv(spark, csv_dir)).collect()}
    assert out["missing_https"]["n"] == 3
    assert out["missing_https"]["examples"] == ["http://c.example", " https://d.example", "HTTPS://E.EXAMPLE"]
    assert (out["duplicate"]["n"], out["duplicate"]["examples"]) == (1, ["https://a.example"])


def test_rejects_rows_without_origin(spark, csv_dir):
    out = registry.registry_rejects(read_registry_csv(spark, csv_dir)).collect()
    assert [(r["line_no"], r["reason"]) for r in out] == [(5, "missing_origin")]


def test_clean_keeps_first_row_and_conforms(spark, csv_dir):
    rows = {r["origin"]: r for r in registry.clean_registry(read_registry_csv(spark, csv_dir), NOW).collect()}
    assert sorted(rows) == [" https://d.example", "HTTPS://E.EXAMPLE", "http://c.example", "https://a.example",
                            "https://b.example"]
    a = rows["https://a.example"]
    assert (a["dealer_name"], a["platform_version"], a["is_active"], a["tags"]) == ("Alpha", "3.10", True, "tier1")
    assert rows["https://b.example"]["is_active"] is False
    assert rows["http://c.example"]["is_active"] is True  # N/A reads as true
    assert rows["http://c.example"]["dealer_group"] == ""
    assert rows[" https://d.example"]["is_active"] is False
    assert rows["HTTPS://E.EXAMPLE"]["is_active"] is True
    assert a["added_at"] == a["updated_at"]


def test_full_load_replaces_and_append_repeats(spark, csv_dir, workdir):
    table = RegistryTable(spark, os.path.join(workdir, "origins.parquet"))
    text = read_registry_csv(spark, csv_dir)
    first = loads.load_registry_full(text, table, NOW)
    again = loads.load_registry_full(text, table, NOW)
    assert (first["written"], first["total"]) == (5, 5)
    assert (again["written"], again["total"]) == (5, 5)
    appended = loads.load_registry_append(text, table, NOW)
    assert (appended["written"], appended["total"]) == (5, 10)


def test_reader_keeps_quoted_line_breaks_in_one_row(spark, workdir):
    path = os.path.join(workdir, "breaks.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + 'https://a.example,"Alpha\nMotors",,,,,,true,\nhttps://b.example,Beta,,,,,,true,\n')
    rows = read_registry_csv(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["dealer_name"]) for r in rows] == [(1, "Alpha\nMotors"), (2, "Beta")]


def test_reader_numbers_lines_across_splits(spark, workdir):
    path = os.path.join(workdir, "big.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "".join(f"https://s{i}.example,N{i},,,,,,true,\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_registry_csv(spark, path, multiline=False).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["origin"]) for r in rows) == [(i + 1, f"https://s{i}.example") for i in range(3000)]


def _write(workdir, name, text):
    path = os.path.join(workdir, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_reader_matches_columns_by_each_files_own_header(spark, workdir):
    paths = [
        _write(workdir, "a.csv", HEADER + "https://a.example,Alpha,,,,,,true,\n"),
        _write(workdir, "b new.csv", "dealer_name,origin\nBeta,https://b.example\n"),
    ]
    for given in (paths, workdir):
        rows = {r["origin"]: r for r in read_registry_csv(spark, given).collect()}
        assert {o: (r["dealer_name"], r["line_no"]) for o, r in rows.items()} == {
            "https://a.example": ("Alpha", 1), "https://b.example": ("Beta", 1),
        }
        assert rows["https://b.example"]["is_active"] is None


def test_reader_refuses_any_file_without_origin(spark, workdir):
    _write(workdir, "a.csv", HEADER + "https://a.example,Alpha,,,,,,true,\n")
    _write(workdir, "b.csv", "site,dealer_name\nhttps://b.example,Beta\n")
    with pytest.raises(MissingOriginColumn, match="b.csv"):
        read_registry_csv(spark, workdir)


def test_first_row_of_several_files_is_the_first_files(spark, workdir):
    _write(workdir, "1.csv", HEADER + "https://x.example,X,,,,,,true,\nhttps://a.example,First,,,,,,true,\n")
    _write(workdir, "2.csv", HEADER + "https://a.example/,Second,,,,,,true,\nhttps://a.example,Third,,,,,,true,\n")
    text = read_registry_csv(spark, workdir)
    kept = {r["origin"]: r["dealer_name"] for r in registry.clean_registry(text, NOW).collect()}
    assert kept == {"https://x.example": "X", "https://a.example": "First"}
    assert {r["issue"]: r["n"] for r in registry.audit_registry(text).collect()} == {"missing_https": 0, "duplicate": 2}


def test_rows_without_origin_are_stored_beside_the_registry(spark, csv_dir, workdir):
    table = RegistryTable(spark, os.path.join(workdir, "wh", "origins.parquet"))
    text = read_registry_csv(spark, csv_dir)
    for _ in range(2):
        loads.load_registry_full(text, table, NOW)
        stored = spark.read.parquet(os.path.join(workdir, "wh", "registry_rejects.parquet")).collect()
        assert [tuple(r) for r in stored] == [(5, "dealers_full.csv", "missing_origin")]
