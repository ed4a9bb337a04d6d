from __future__ import annotations

import fnmatch
from collections import defaultdict

from rivulet.operators import inbox as I
from rivulet.plans import inbox as plans
from tests.helpers import multiset, rows_of, spark_rows


def route(name):
    return "archive" if fnmatch.fnmatchcase(name, "I_*01.xml") else "failed"


def test_route_examples(spark):
    # File names made up for the test.
    names = ["I_7_01.xml", "I_01.xml", "I_7_101.xml", "I_7_02.xml", "i_7_01.xml", "I_7_01.XML", "I_7_01.xml.bak",
             "_notes.txt", "I_7_01.xml ", ".I_7_01.xml", "I_x\n01.xml", "I_7_01.xml\n"]
    df = spark.createDataFrame([(f"/in/{n}", n, 1) for n in names], "file_path string, file_name string, length bigint")
    got = {r.file_name: r.route for r in I.route_files(df).collect()}
    assert ".I_7_01.xml" not in got
    assert got == {n: route(n) for n in names if not n.startswith(".")}


def test_triage_listing_summary_and_clashes(spark, sf):
    files = rows_of(sf, "inbox_files")
    visible = [f for f in files if not f["file_name"].startswith(".")]
    routed = [(f["file_path"], f["file_name"], route(f["file_name"]), f["length"]) for f in visible]
    assert spark_rows(plans.file_triage(spark, sf)) == multiset(routed)
    listing = [(f["file_path"], f["file_name"], f["length"], f["modified_at"]) for f in visible]
    assert plans.inbox_listing(spark, sf).count() == len(listing)
    summary = defaultdict(lambda: [0, 0])
    for _, _, r, n in routed:
        summary[r][0] += 1
        summary[r][1] += n
    assert spark_rows(plans.inbox_route_summary(spark, sf)) == multiset((k, *v) for k, v in summary.items())
    groups = defaultdict(list)
    for p, n, r, _ in routed:
        groups[(r, n)].append(p)
    clashes = [(r, n, len(ps), sorted(ps, key=lambda s: s.encode())) for (r, n), ps in groups.items() if len(ps) > 1]
    got = [(r.route, r.file_name, r.files, list(r.paths)) for r in plans.inbox_name_clashes(spark, sf).collect()]
    assert sorted(got) == sorted(clashes)


def test_listing_by_folder(spark, sf):
    files = rows_of(sf, "inbox_files")
    folder = files[0]["file_path"].rsplit("/", 1)[0]
    expected = {f["file_path"] for f in files if f["file_path"].rsplit("/", 1)[0] == folder and not f["file_name"].startswith(".")}
    assert {r.file_path for r in plans.inbox_listing(spark, sf, folder=folder).collect()} == expected
