"""Entity grouping against a brute-force union-find, and incremental-append laws."""

from __future__ import annotations

from starloom.plans import report_jobs


def _union_find_groups(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_link = {}
    for r in records:
        parent.setdefault(r.src_ord, r.src_ord)
        links = [("id", r.id)]
        if r.assessorID is not None:
            a = r.assessorID.strip()
            if a and a.lower() != "unknown":
                links.append(("assessor", a))
        if r.formattedAddress is not None:
            links.append(("address", r.formattedAddress.strip().lower()))
        for link in links:
            if link in first_by_link:
                union(first_by_link[link], r.src_ord)
            else:
                first_by_link[link] = r.src_ord
    return {k: find(k) for k in parent}


def test_entity_groups_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{folder}/property_records.parquet").select(
        "src_ord", "id", "assessorID", "formattedAddress").collect()
    expected = _union_find_groups(records)
    got = {r.src_ord: r.group_id for r in report_jobs.property_entity_groups(spark, folder).collect()}
    assert got == expected
