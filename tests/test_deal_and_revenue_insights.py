"""Reports on how deals and revenue developed, against plain Python over the rows of their tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from conftest import REPORT_DATE, data_dir
from jobs import JOBS
from pyspark.sql import functions as F

from dealgrid.operators import cleaning as C
from dealgrid.operators import matrix as M
from dealgrid.plans import pipeline
from dealgrid.plans.context import read_published
from dealgrid.rules import DEFAULT_LEDGER_RULES as LEDGER
from dealgrid.rules import DEFAULT_PIPELINE_RULES as RULES
from dealgrid.sources.tables import Tables


def trimmed(text):
    return None if text is None else text.rstrip(" ")


@pytest.fixture(params=["sf0.001", "odd"])
def t(spark, request):
    """The rows of every table of a folder, read when asked for."""

    class Rows(dict):
        folder = data_dir(request.param)

        def __missing__(self, name):
            self[name] = Tables(spark, self.folder)[name].collect()
            return self[name]

        def result(self, job):
            return [tuple(r) for r in JOBS[job](spark, self.folder).collect()]

    return Rows()


def agree(got, expected):
    assert Counter(got) == Counter(expected)


def is_real(name):
    return name is not None and not any(marker in name for marker in RULES.test_deal_substrings)


def is_summit(product):
    name, code = product.ProductName or "", product.ProductCode or ""
    return any(s in name for s in LEDGER.exception_name_substrings) or any(s in code for s in LEDGER.exception_code_substrings)


def test_option_audit(t):
    catalog, deals = t["property_catalog"], t["crm_deals"]
    columns = {c.lower(): c for c, v in deals[0].asDict().items() if any(isinstance(d[c], str) for d in deals)}
    expected = []
    for name in {r.name for r in catalog if r.type == "enumeration"}:
        column = columns.get(name.replace("_", "").lower())
        if not column:
            continue
        options = {trimmed(x) for r in catalog if r.name == name for o in r.options or () for x in (o.label, o.value) if x is not None}
        for value, n in Counter(trimmed(d[column]) for d in deals if d[column] is not None).items():
            match = "exact" if value in options else "case" if value.lower() in {o.lower() for o in options} else "none"
            expected.append((name, value, n, match))
    assert expected
    agree(t.result("deal_option_audit"), expected)


def display_names():
    return dict(RULES.raw_to_display())


def test_sold_not_started(t):
    products = defaultdict(set)
    for s in t["deal_stages"]:
        if trimmed(s.pipeline_label) in display_names():
            products[trimmed(s.stage_id)].add(display_names()[trimmed(s.pipeline_label)])
    bought, amounts, started = defaultdict(set), Counter(), defaultdict(set)
    for d in t["crm_deals"]:
        company = None if d.CompanyID == -1 else d.CompanyID
        if not is_real(d.DealName):
            continue
        for product in products.get(trimmed(d.DealStage), ()):
            if company is not None:
                started[company, product].add(d.DealID)
        kind = trimmed(d.BSDealType)
        if trimmed(d.Pipeline) == RULES.sales_pipeline_id and d.IsClosedWon == 1 and kind not in (None, "None"):
            bought[company, kind].add(d.DealID)
            amounts[company, kind] += d.Amount or 0
    names = {c.CompanyID: c.Name for c in t["crm_companies"]}
    expected = [
        (c, p, names.get(c), len(ids), len(started[c, p]), len(ids) - len(started[c, p]), Decimal(amounts[c, p]))
        for (c, p), ids in bought.items() if len(ids) > len(started[c, p])
    ]
    assert expected
    agree(t.result("sold_not_started"), expected)


def test_stage_conversion(t, spark):
    lost_stages = {trimmed(s.stage_id) for s in t["deal_stages"] if (s.stage_label or "").strip(" ") in RULES.excluded_stage_labels}
    deals = {r.hs_object_id: r for r in JOBS["raw_deal_upsert"](spark, t.folder).collect() if is_real(r.dealname)}
    reached = defaultdict(set)
    for stay in JOBS["deal_stage_history"](spark, t.folder).collect():
        reached[stay.dealstage].add(stay.hs_object_id)
    places = defaultdict(list)
    for s in JOBS["stage_map"](spark, t.folder).collect():
        places[s.pipeline_label, trimmed(s.stage_id), s.StageName].append(s.probability)
    expected = []
    for (label, stage, name), chances in places.items():
        there = [deals[i] for i in reached[stage] if i in deals]
        won = sum(trimmed(d.hs_is_closed_won) == "true" for d in there)
        lost = sum(trimmed(d.hs_is_closed_won) != "true" and trimmed(d.dealstage) in lost_stages for d in there)
        known = [c for c in chances if c is not None]
        expected.append((label, stage, name, max(known, default=None), len(there), won, lost, won / (won + lost) if won + lost else None))
    assert any(row[5] for row in expected)
    agree(t.result("stage_conversion"), expected)


def next_month(day):
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def test_value_bridge(t, spark):
    judged = C.judge_deals(Tables(spark, t.folder)["raw_deals"].union(Tables(spark, t.folder)["raw_deal_updates"].drop("archived", "extracted_at")))
    read = {r.raw_amount: r.Amount for r in judged.select("raw_amount", "Amount").distinct().collect()}
    versions = defaultdict(dict)
    early = dt.datetime(1, 1, 1)
    for rank, name in enumerate(("raw_deals", "raw_deal_updates")):
        for r in t[name]:
            extracted, archived = (r.extracted_at, bool(r.archived)) if rank else (early, False)
            stage = trimmed(r.dealstage)
            version = (rank, extracted or early, archived, stage is not None, stage or "", read[r.amount] or Decimal(0), trimmed(r.hs_is_closed_won) == "true")
            at = versions[r.hs_object_id]
            at[r.hs_lastmodifieddate] = max(at.get(r.hs_lastmodifieddate, version), version)
    labels = defaultdict(set)
    for s in JOBS["stage_map"](spark, t.folder).collect():
        if s.is_closed != "true":
            labels[trimmed(s.stage_id)].add(s.pipeline_label)

    def state(deal, before):
        times = [time for time in deal if time < before]
        if not times:
            return set(), Decimal(0), False
        _, _, archived, known, stage, value, won = deal[max(times)]
        return labels[stage] if known and not archived else set(), value, won and not archived

    first = min(time for deal in versions.values() for time in deal).date().replace(day=1)
    rows = defaultdict(lambda: [Decimal(0)] * 6)
    month = first
    while next_month(month) <= dt.date.fromisoformat(REPORT_DATE):
        end = next_month(month)
        for deal in versions.values():
            (was, old, _), (now, new, won) = (state(deal, dt.datetime.combine(day, dt.time())) for day in (month, end))
            for label in was | now:
                row = rows[end - dt.timedelta(days=1), label] = list(rows[end - dt.timedelta(days=1), label])
                row[0] += old * (label in was)
                row[1] += new * (label not in was)
                row[2 if won else 3] += old * (label not in now)
                row[4] += (new - old) * (label in was and label in now)
                row[5] += new * (label in now)
        month = end
    got = t.result("pipeline_value_bridge")
    agree(got, [(*at, *amounts) for at, amounts in rows.items()])
    for _, _, opening, entered, won, left, revalued, closing in got:
        assert opening + entered + revalued - won - left == closing


def test_revenue_definition_gaps(t):
    scope = {s.SubsidiaryID for s in t["subsidiaries"] if any(p in (s.SubsidiaryName or "") for p in ("B/S", "BS")) or "Sell" in (s.SubsidiaryName or "").partition("Buy")[2]}
    summit = {trimmed(p.ProductCode) for p in t["gl_products"] if is_summit(p)}
    category = {p.CVProductID for p in t["gl_products"] if p.ProductSubCategoryName == LEDGER.target_subcategory}
    counts, amounts = Counter(), Counter()
    for line in {r.GLLineID: r for r in t["gl_lines"]}.values():
        posted = line.IsGLPosting == 1
        flags = (posted and line.SubsidiaryID in scope, posted and trimmed(line.ProductID) in summit,
                 line.SourceTransactionTypeID in LEDGER.sales_transaction_types and line.CVProductID in category)
        if any(flags):
            counts[trimmed(line.ProductID), posted, *flags] += 1
            amounts[trimmed(line.ProductID), posted, *flags] += line.Amount
    got = t.result("revenue_definition_gaps")
    agree(got, [(*at, n, amounts[at]) for at, n in counts.items()])
    assert sum(r[-1] for r in got if r[2] or r[3]) == sum(r[4] for r in t.result("advisory_revenue_by_month"))


def test_client_cohorts(t, spark):
    from dealgrid.operators import ledger as L

    tables = Tables(spark, t.folder)
    group = {r.CustomerCode: r.group_id for r in JOBS["customer_identity_groups"](spark, t.folder).collect()}
    revenue = defaultdict(Counter)
    for line in L.advisory_lines(tables["gl_lines"], tables["subsidiaries"], tables["gl_products"]).collect():
        code = trimmed(line.CustomerID)
        if code not in (None, "UNKNOWN"):
            revenue[group[code]][line.GLDate.year * 12 + line.GLDate.month - 1] += line.Amount
    last = max(month for months in revenue.values() for month in months)
    cohorts = defaultdict(list)
    for months in revenue.values():
        cohorts[min(months)].append(months)
    expected = [
        (f"{start // 12:04}-{start % 12 + 1:02}", month - start, len(clients), sum(month in c for c in clients), Decimal(sum(c[month] for c in clients)))
        for start, clients in cohorts.items() for month in range(start, last + 1)
    ]
    agree(t.result("client_revenue_cohorts"), expected)


def test_report_from_extracts(t, spark):
    """The refreshed deals follow the extracts, and a further run on them changes nothing."""
    got = t.result("report_from_extracts")
    refreshed = {r.DealID: r for r in read_published(spark, "report_from_extracts", t.folder).collect()}
    clean = {r.DealID: r for r in JOBS["clean_deal_load"](spark, t.folder).collect()}
    unreadable = {r.hs_object_id for r in JOBS["quarantined_deals"](spark, t.folder).collect()}
    full, updates = ({r.hs_object_id for r in t[name]} for name in ("raw_deals", "raw_deal_updates"))
    old = {r.DealID: r for r in t["crm_deals"]}
    expected = {}
    for i in old.keys() | clean.keys():
        if i in clean and (i in old or i not in full):
            base = old[i].asDict() if i in old else dict.fromkeys(t["crm_deals"][0].asDict())
            expected[i] = {**base, **clean[i].asDict()}
        elif i in old and (i in unreadable or i not in full | updates):
            expected[i] = old[i].asDict()
    assert {i: r.asDict() for i, r in refreshed.items()} == expected
    tables = Tables(spark, t.folder)
    deals = read_published(spark, "report_from_extracts", t.folder)
    again = C.refreshed_deals(deals, JOBS["clean_deal_load"](spark, t.folder), JOBS["quarantined_deals"](spark, t.folder), tables["raw_deals"], tables["raw_deal_updates"])
    matrix = M.stage_matrix(again, tables["deal_stages"], tables["deal_pipelines"], None, None, REPORT_DATE)
    agree([tuple(r) for r in M.matrix_report(matrix).collect()], got)
    assert pipeline.matrix_report(spark, t.folder).columns == M.matrix_report(matrix).columns


def test_table_profile(t, spark):
    from dealgrid.sources.schemas import SCHEMAS

    def plain(value):
        return trimmed(value) if isinstance(value, str) else tuple(value) if isinstance(value, list) else value

    got = {r[:2]: r[2:] for r in t.result("table_profile")}
    assert set(got) == {(name, column) for name, schema in SCHEMAS.items() for column in schema.names}
    for (name, column), (n, nulls, blanks, distinct, top_count, top, least, greatest) in got.items():
        values = [plain(row[column]) for row in t[name]]
        counts = Counter(v for v in values if v is not None)
        most = max(counts.values(), default=0)
        is_text = SCHEMAS[name][column].dataType.simpleString() == "string"
        assert (n, nulls, distinct, top_count) == (len(values), values.count(None), len(counts), most), (name, column)
        assert blanks == (sum(v is not None and not v.strip(" ") for v in values) if is_text else 0)
        assert (top is None) == (not counts)
        if is_text and counts:
            assert counts[top] == most and least == min(counts) and greatest == max(counts, key=lambda v: v.encode())


def test_forecast_shares_out_the_trend(spark):
    from dealgrid.operators.forecast import forecast_revenue, held_out_errors

    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(24):  # all revenue grows by 10 a month, a quarter of it from product a
        month = dt.date(2023 + i // 12, i % 12 + 1, 1)
        rows += [("a", month, (100.0 + 10 * i) / 4), (None, month, (100.0 + 10 * i) * 3 / 4)]
    monthly = spark.createDataFrame([*rows, ("later", start, 9.0)], "ProductID string, month date, amount double").withColumn("amount", F.col("amount").cast("decimal(28,2)"))
    got = {(r.ProductID, r.month): r.forecast for r in forecast_revenue(monthly, start).collect()}
    assert len(got) == 24
    for i in range(12):
        whole = 100 + 10 * (24 + i)
        assert got["a", f"2025-{i + 1:02}"] == pytest.approx(whole / 4) and got[None, f"2025-{i + 1:02}"] == pytest.approx(whole * 3 / 4)
    for row in held_out_errors(monthly, start).collect():
        assert row.forecast == pytest.approx(row.actual) and row.repeated < row.actual
    assert forecast_revenue(monthly.limit(0), start).count() == 0
    assert {r.forecast for r in forecast_revenue(monthly.where("month = '2024-12-01'"), start).collect()} == {330 / 4, 330 * 3 / 4}


def test_forecast_beats_repeating_the_last_year(spark):
    folder = data_dir("sf0.1")
    rows = JOBS["product_revenue_forecast"](spark, folder).collect()
    assert len(rows) == 12 * len({r.ProductID for r in rows}) and {r.month for r in rows} == {f"{2026 + i // 12}-{i % 12 + 1:02}" for i in range(6, 18)}
    errors = JOBS["product_revenue_errors"](spark, folder).collect()
    actual, expected = (sum(r[name] for r in errors) for name in ("actual", "forecast"))
    assert abs(expected - actual) < 0.15 * actual
    assert sum(abs(r.forecast - r.actual) for r in errors) < 0.9 * sum(abs(r.repeated - r.actual) for r in errors)
