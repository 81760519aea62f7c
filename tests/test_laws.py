"""Laws that tie the result sets together, checked on the sample tables and on the odd-rows copy."""

from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from jobs import JOBS

FOLDERS = ["sf0.01", "odd"]


def rows(spark, name, folder):
    return JOBS[name](spark, data_dir(folder)).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphan_counts_add_up(spark, folder):
    audit = rows(spark, "orphan_stage_audit", folder)[0]
    assert audit.total_deals == audit.orphaned_stages + audit.matched_stages
    assert len(rows(spark, "orphan_stage_deals", folder)) == audit.orphaned_stages


@pytest.mark.parametrize("folder", FOLDERS)
def test_crosstab_totals_lie_between_largest_cell_and_cell_sum(spark, folder):
    cells = defaultdict(list)
    for r in rows(spark, "stage_crosstab", folder):
        cells[r.deal_type].append(r.deal_count)
    totals = {r.deal_type: r.total_deals for r in rows(spark, "funnel_totals", folder)}
    assert set(cells) == set(totals)
    for deal_type, counts in cells.items():
        assert max(counts) <= totals[deal_type] <= sum(counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_mismatches_are_a_subset_of_the_map(spark, folder):
    full = {(r.cv_deal_type, r.pipeline_label): r.cnt for r in rows(spark, "deal_type_funnel_map", folder)}
    for r in rows(spark, "deal_type_mismatches", folder):
        assert full[(r.cv_deal_type, r.pipeline_label)] == r.cnt


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_counts_sum_to_the_table(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/raw_deals.parquet").count()
    assert sum(r.cnt for r in rows(spark, "closed_won_counts", folder)) == raw
    assert sum(r.deal_count for r in rows(spark, "funnel_usage_full", folder)) == raw


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_audits_add_up(spark, folder):
    for r in rows(spark, "ledger_orphan_audit", folder):
        assert r.total_lines == r.null_refs + r.orphan_refs + r.matched_refs
    for r in rows(spark, "dimension_key_audit", folder):
        assert (r.repeated_keys == 0) == (r.row_count == r.null_keys + r.distinct_keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posting_breakdown_sales_rows_sum_to_category_sales(spark, folder):
    sums = defaultdict(lambda: [0, 0])
    for r in rows(spark, "posting_breakdown", folder):
        if r.SourceTransactionTypeID in ("SalesOrd", "CashSale"):
            sums[r.ProductName][0] += r.line_count
            sums[r.ProductName][1] += r.total_amount
    by_name = defaultdict(lambda: [0, 0])
    for r in rows(spark, "category_sales_by_product", folder):
        by_name[r.ProductName][0] += r.line_count
        by_name[r.ProductName][1] += r.total_amount
    assert dict(sums) == dict(by_name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_matrix_is_the_bag_of_its_branches(spark, folder):
    matrix = rows(spark, "stage_matrix", folder)
    funnel = rows(spark, "funnel_deals", folder)
    holders = rows(spark, "stage_placeholders", folder)
    wins = rows(spark, "cross_sell_wins", folder)
    assert len(matrix) == len(funnel) + len(holders) + len(wins)
    placeholder_rows = [r for r in matrix if r.DealID is None]
    assert len(placeholder_rows) == len(holders)
    positions = Counter(
        (r.PipelineLabel, r.PipelineID, r.StageName, r.StageGroup, r.StageGroupOrder, r.StageOrder, r.PipelineOrder)
        for r in placeholder_rows
    )
    assert all(n == 1 for n in positions.values())
    stage_positions = {(r.pipeline_label, r.pipeline_id, r.StageName, r.StageGroup, r.StageGroupOrder, r.StageOrder)
                       for r in rows(spark, "stage_map", folder)}
    assert {p[:6] for p in positions} == stage_positions
