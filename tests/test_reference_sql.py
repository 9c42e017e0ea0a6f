"""Each batch job against its reference SQL, run by DuckDB on the same tables."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_spark, rows_of_sql
from reelpulse.plans import jobs, replay, sql

FOLDERS = ["odd", "sf0.001"]
COUNTERS = ("start_only", "half", "full")


def job(name):
    return getattr(jobs, name, None) or getattr(replay, name)


def flatten(df):
    structs = [f.name for f in df.schema.fields if f.dataType.typeName() == "struct"]
    return df.select(*[c for c in df.columns if c not in structs],
                     *[F.col(f"{c}.{x}") for c in structs for x in COUNTERS])


CASES = sorted(sql.reference_sql().items()) + [
    ("movie_report", sql.MOVIE_REPORT_FLAT_SQL),
    ("answer_movie_requests", sql.ANSWER_MOVIE_REQUESTS_FLAT_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, reference):
    tables_dir = f"{data_root}/{folder}"
    got = rows_of_spark(flatten(job(name)(spark, tables_dir)))
    want = rows_of_sql(duck(tables_dir), reference)
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", ["catalog_scan", "catalog_rejects", "catalog_head"])
def test_catalog_jobs_on_the_largest_catalog(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.1"
    got = rows_of_spark(job(name)(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql.reference_sql()[name])
    extra, missing = diff(got, want)
    assert not extra and not missing
    if name == "catalog_rejects":
        assert {r[2] for r in got} >= {"malformed", "missing", "type"}
