"""Cleaning, reconciling and following deals, on made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import deal, table
from conftest import data_dir

from dealgrid.operators import cleaning, history
from dealgrid.plans import maintenance, pipeline

DAY = dt.datetime(2026, 1, 1)


def raw(deal_id, **kw):
    return {"hs_object_id": deal_id, "createdate": DAY, "hs_lastmodifieddate": DAY, **kw}


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.mark.parametrize(
    "text, amount",
    [
        ("1234.50", "1234.50"), ("12,345", "12345"), (" -1,234,567.8 ", "-1234567.80"), ("0012", "12"),
        ("", None), (" n/a ", None), (None, None), ("9999999999999999.99", "9999999999999999.99"),
    ],
)
def test_amounts_that_read(spark, text, amount):
    got = cleaning.clean_deals(cleaning.judge_deals(table(spark, "raw_deals", [raw(1, amount=text)]))).collect()
    assert [r.Amount for r in got] == [amount and Decimal(amount)]


def test_unreadable_deals_are_quarantined_with_their_raw_values(spark):
    bad = ["1234,567", "12,34", "1.234", "1e5", "$5", "+5", "٣", "5.", "5\n", "10000000000000000", "9" * 60]
    deals = [raw(i, amount=text) for i, text in enumerate(bad)]
    deals += [raw(90, hs_is_closed_won="yes "), raw(91, hs_is_closed_won=" TRUE", dealname=" A  "), raw(92, hs_is_closed_won="")]
    judged = cleaning.judge_deals(table(spark, "raw_deals", deals))
    assert rows(cleaning.clean_deals(judged), "DealID", "DealName", "IsClosedWon") == [(91, " A", 1)]
    held = {r.hs_object_id: r for r in cleaning.quarantined_deals(judged).collect()}
    assert [held[i].amount for i in range(len(bad))] == bad
    assert held[90].hs_is_closed_won == "yes " and held[90].reason == "unreadable closed-won flag"


def test_reconciliation_lists_each_differing_field(spark):
    raws = [raw(1, dealname="A ", amount="5"), raw(2, dealname="B"), raw(3), raw(4, amount="?"), raw(6, dealname="same")]
    blank = {"IsClosedWon": None, "CreatedAtUTC": DAY}
    deals = [deal(1, **blank | {"DealName": "A"}), deal(2, **blank | {"DealName": "b"}), deal(4), deal(5), deal(6, **blank | {"DealName": "same"})]
    found = cleaning.deal_layer_reconciliation(cleaning.judge_deals(table(spark, "raw_deals", raws)), table(spark, "crm_deals", deals))
    assert rows(found) == [
        (1, "Amount", "5.00", None), (2, "DealName", "B", "b"), (3, "DealID", "3", None), (5, "DealID", None, "5"),
    ]


def test_names_like_tests_in_any_case(spark):
    names = ["LATEST offer", "test drive", "big daddy", "Big Daddy ", None, "plain"]
    deals = table(spark, "crm_deals", [deal(i, DealName=name) for i, name in enumerate(names)])
    assert rows(cleaning.test_name_review(deals), "DealID", "dropped") == [(0, True), (1, False), (2, False), (3, True)]


def test_stays_end_at_the_next_version_and_return_as_new_rows(spark):
    at = lambda day: DAY + dt.timedelta(days=day)
    full = [raw(1, dealstage="a", hs_lastmodifieddate=at(0)), raw(1, dealstage="a ", hs_lastmodifieddate=at(2)), raw(1, dealstage="x", hs_lastmodifieddate=at(5))]
    updates = [
        raw(1, dealstage="b", hs_lastmodifieddate=at(5), extracted_at=at(6)),
        raw(1, dealstage="a", hs_lastmodifieddate=at(7), extracted_at=at(8)),
        raw(2, dealstage="c", hs_lastmodifieddate=at(0), extracted_at=at(1)),
        raw(2, dealstage="c", hs_lastmodifieddate=at(1), extracted_at=at(1), archived=True),
        raw(2, dealstage="c", hs_lastmodifieddate=at(3), extracted_at=at(3)),
        raw(3, hs_lastmodifieddate=at(0), extracted_at=at(1)),
    ]
    got = history.deal_stage_history(table(spark, "raw_deals", full * 2), table(spark, "raw_deal_updates", updates * 2), dt.date(2026, 1, 11))
    assert rows(got) == sorted([
        (1, "a", at(0), at(5), 5), (1, "b", at(5), at(7), 2), (1, "a", at(7), None, 3),
        (2, "c", at(0), at(1), 1), (2, "c", at(3), None, 7), (3, None, at(0), None, 10),
    ], key=repr)


def test_month_ends_count_deals_that_stay_put(spark):
    stays = spark.createDataFrame(
        [
            (1, "s", dt.datetime(2026, 1, 31, 23, 59), None),
            (2, "s", dt.datetime(2026, 1, 2), dt.datetime(2026, 2, 1)),
            (3, "s", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 31, 23, 59)),
            (4, "unknown", dt.datetime(2026, 1, 2), None),
            (5, "s", dt.datetime(2026, 3, 31), None),
        ],
        "hs_object_id long, dealstage string, entered_at timestamp_ntz, left_at timestamp_ntz",
    )
    stages = spark.createDataFrame([("s ", "P", "G", 2), ("s", "P", "G", 1), ("s", "Q", "G", 1)], "stage_id string, pipeline_label string, StageGroup string, StageGroupOrder int")
    got = history.stage_group_month_ends(stays, stages, dt.date(2026, 3, 31))
    ends = [(dt.date(2026, 1, 31), 2), (dt.date(2026, 2, 28), 1)]
    assert rows(got) == sorted([(day, label, "G", 1, n) for day, n in ends for label in "PQ"], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_current_deal_is_cleaned_or_quarantined_and_stands_in_one_stage(spark, folder):
    data = data_dir(folder)
    current = sorted(r[0] for r in maintenance.raw_deal_upsert(spark, data).select("hs_object_id").collect())
    clean = [r.DealID for r in maintenance.clean_deal_load(spark, data).collect()]
    held = [r.hs_object_id for r in maintenance.quarantined_deals(spark, data).collect()]
    assert sorted(clean + held) == current
    standing = pipeline.deal_stage_history(spark, data).where("left_at IS NULL").select("hs_object_id")
    assert sorted(r[0] for r in standing.collect()) == current


def test_refreshed_reports_stay_at_the_last_complete_version(spark):
    from dealgrid.plans.context import fresh_path
    from dealgrid.plans.runs import read_result_set

    data = data_dir("sf0.001")
    first = rows(pipeline.report_refresh(spark, data))
    assert [r[0] for r in first] == ["matrix_report", "matrix_weighted_values", "renewals_due", "stage_matrix"]
    unfinished = fresh_path(spark, "report_refresh", data)
    spark.range(3).write.parquet(f"{unfinished}/stage_matrix")
    kept = read_result_set(spark.newSession(), "report_refresh", data, "stage_matrix")
    assert kept.count() == dict((r[0], r[1]) for r in first)["stage_matrix"]
    assert rows(pipeline.report_refresh(spark, data)) == first
