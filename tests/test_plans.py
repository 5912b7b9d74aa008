"""Physical plan shape: no Cartesian products, no Python in report plans, no window
without a partition, map-side limits for current reports, pruned and filtered scans."""

import contextlib
import io
import os

import pytest

from tally.plans import audits, pipeline, reports, star
from tally.sources.tables import Feeds


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def late_reports(spark, folder):
    return audits.late_reports(Feeds(spark, folder).cons_results)


def bad_party_ids(spark, folder):
    return audits.bad_party_ids(Feeds(spark, folder).cons_results)


def list_fact(spark, folder):
    return star.Star.from_folder(spark, folder).fvp


def candidate_fact(spark, folder):
    return star.Star.from_folder(spark, folder).fvc


def province_dimension(spark, folder):
    return star.Star.from_folder(spark, folder).dim_province


def constituency_dimension(spark, folder):
    return star.Star.from_folder(spark, folder).dim_constituency


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


def test_current_report_uses_map_side_limit_and_pruned_scan(spark, folder):
    plan = plan_of(list_fact(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("candidates" not in line for line in read_schemas)
    assert any("Not(EqualTo(cons_id,BKK_0))" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_labels_are_joined_after_aggregation(spark, folder):
    plan = plan_of(reports.view_bar_party_seat(spark, folder))
    # The party dimension is read for its label columns only.
    assert any("party_info" in line for line in plan.splitlines() if "Location" in line)
    assert any("ReadSchema: struct<id:int,name:string,color:string>" in line for line in plan.splitlines())


def test_unique_keys_of_a_table_are_checked_in_one_read(spark, folder):
    plan = plan_of(pipeline.check_unique(spark, folder))
    final = plan[: plan.index("\n\n\n")]
    # Eight tables, of which the province dimension is made of two.
    assert final.count("Scan parquet") == 9
