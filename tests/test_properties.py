"""Property tests on generated rows: counts against plain Python, the merge against a brute force."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import table

from dealgrid.operators import profiling as P
from dealgrid.operators import upsert as U
from dealgrid.rules import DEFAULT_PIPELINE_RULES as RULES

# Generated deal-type text: repeated values, trailing and leading spaces, case, accents, NULL.
TYPES = st.sampled_from(["Valuation", "Valuation ", " Valuation", "valuation", "Évaluation", "", None])
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def raw_row(hs_id, cv, modified_day=1, stage="s", updated=False, extracted_hour=0, archived=None):
    row = {"hs_object_id": hs_id, "dealname": f"deal {hs_id}", "dealstage": stage, "pipeline": "p",
           "cv_deal_type": cv, "createdate": dt.datetime(2024, 1, 1),
           "hs_lastmodifieddate": dt.datetime(2024, 1, modified_day)}
    if updated:
        row.update({"archived": archived, "extracted_at": dt.datetime(2024, 2, 1, extracted_hour)})
    return row


@SLOW
@given(st.lists(TYPES, min_size=0, max_size=30))
def test_deal_type_counts_match_python(spark, values):
    df = table(spark, "raw_deals", [raw_row(i, v) for i, v in enumerate(values)])
    got = {r.cv_deal_type: r.deal_count for r in P.deal_type_counts(df, "cv_deal_type").collect()}
    expected = Counter(v.rstrip(" ") for v in values if v is not None)
    assert got == dict(expected)


VERSION = st.tuples(
    st.integers(1, 4),  # deal id
    st.integers(1, 3),  # modified day
    st.sampled_from(["a", "b", "c"]),  # stage
    st.booleans(),  # from the incremental extract
    st.integers(0, 2),  # extraction hour
    st.sampled_from([None, False, True]),  # archived
)


def _brute_force(versions):
    best = {}
    for hs_id, day, stage, updated, hour, archived in versions:
        rank = (day, 1 if updated else 0, hour if updated else -1, bool(archived) if updated else False, stage)
        if hs_id not in best or rank > best[hs_id][0]:
            best[hs_id] = (rank, stage, updated and bool(archived))
    return {k: v[1] for k, v in best.items() if not v[2]}


@SLOW
@given(st.lists(VERSION, min_size=1, max_size=25))
def test_merge_keeps_the_winning_version(spark, versions):
    full = [raw_row(i, "t", d, s) for i, d, s, u, h, a in versions if not u]
    upd = [raw_row(i, "t", d, s, True, h, a) for i, d, s, u, h, a in versions if u]
    merged = U.raw_deal_upsert(table(spark, "raw_deals", full), table(spark, "raw_deal_updates", upd))
    got = {r.hs_object_id: r.dealstage for r in merged.collect()}
    assert got == _brute_force(versions)
    # Merging the updates again changes nothing.
    again = U.raw_deal_upsert(merged, table(spark, "raw_deal_updates", upd))
    assert {r.hs_object_id: r.dealstage for r in again.collect()} == got


# Generated stage labels: every grouped label, the excluded ones, unknown and NULL labels, with
# stray spaces and a lower-case variant; pipeline labels raw, long, padded and unrelated.
BASE_LABELS = [lab for g in RULES.stage_groups for lab in g.labels] + list(RULES.excluded_stage_labels) + ["Legal Review"]
STAGE_LABELS = st.one_of(
    st.sampled_from(BASE_LABELS),
    st.sampled_from(BASE_LABELS).map(lambda s: f" {s} "),
    st.sampled_from(BASE_LABELS).map(str.lower),
    st.none(),
)
PIPELINE_LABELS = st.one_of(
    st.sampled_from(RULES.raw_pipeline_labels()),
    st.sampled_from(RULES.raw_pipeline_labels()).map(lambda s: s + "  "),
    st.sampled_from(list(RULES.long_pipeline_labels) + ["Sales Pipeline", "advbs | va"]),
)


def _expected_stage_map(rows):
    names = dict(RULES.stage_renames)
    groups = {lab: (g.name, g.order) for g in RULES.stage_groups for lab in g.labels}
    display = dict(RULES.raw_to_display())
    out = []
    for sid, plabel, slabel in rows:
        trimmed = slabel.strip(" ") if slabel is not None else None
        if plabel.rstrip(" ") not in display or trimmed is None or trimmed in RULES.excluded_stage_labels:
            continue
        group, order = groups.get(trimmed, (trimmed, RULES.unknown_group_order))
        out.append((sid, display[plabel.rstrip(" ")], names.get(trimmed, trimmed), group, order))
    return sorted(out, key=repr)


@SLOW
@given(st.lists(st.tuples(PIPELINE_LABELS, STAGE_LABELS), min_size=1, max_size=30))
def test_stage_map_matches_the_rule_tables(spark, pairs):
    from dealgrid.operators.stages import stage_map

    rows = [(f"s{i}", p, s) for i, (p, s) in enumerate(pairs)]
    stages = table(spark, "deal_stages", [
        {"stage_id": sid, "pipeline_id": "x", "pipeline_label": p, "stage_label": s, "display_order": 1}
        for sid, p, s in rows])
    got = sorted(((r.stage_id, r.pipeline_label, r.StageName, r.StageGroup, r.StageGroupOrder)
                  for r in stage_map(stages).collect()), key=repr)
    assert got == _expected_stage_map(rows)


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-400, 400)), min_size=1, max_size=30))
def test_renewal_buckets_match_their_definition(spark, offsets):
    from dealgrid.operators.deals import renewal_status

    as_of = dt.date(2026, 7, 1)
    deals = table(spark, "crm_deals", [
        {"DealID": i, "CreatedAtUTC": dt.datetime(2024, 1, 1), "CreatedAtMST": dt.datetime(2024, 1, 1),
         "BACRenewalDate": None if d is None else as_of + dt.timedelta(days=d)}
        for i, d in enumerate(offsets)])
    got = {r.DealID: (r.DaysUntilRenewal, r.RenewalStatus) for r in renewal_status(deals, as_of).collect()}
    for i, d in enumerate(offsets):
        status = ("No Renewal Date" if d is None else "Past Due" if d < 0 else
                  "Within 90 Days" if d <= 90 else "Active")
        assert got[i] == (d, status)


CODES = st.sampled_from(["C1", "C2", "C2 ", "C3", "C4", "C5", "UNKNOWN", None])
IDS = st.one_of(st.none(), st.integers(1, 6))


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for code, cv in pairs:
        if code is None or code.rstrip(" ") == "UNKNOWN":
            continue
        a = ("c", code.rstrip(" "))
        parent.setdefault(a, a)
        if cv is not None:
            b = ("v", cv)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        codes = sorted(n[1] for n in members if n[0] == "c")
        ids = [n for n in members if n[0] == "v"]
        for code in codes:
            out[code] = (codes[0], len(codes), len(ids))
    return out


@SLOW
@given(st.lists(st.tuples(CODES, IDS), min_size=1, max_size=25), st.lists(st.tuples(CODES, IDS), max_size=25))
def test_identity_groups_match_a_union_find(spark, customer_links, line_links):
    from dealgrid.operators.identity import customer_identity_groups

    customers = spark.createDataFrame(customer_links, "CustomerCode string, CVCustomerID bigint")
    lines = spark.createDataFrame(line_links, "CustomerID string, CVCustomerID bigint")
    got = {r.CustomerCode: (r.group_id, r.group_size, r.cv_ids) for r in customer_identity_groups(lines, customers).collect()}
    assert got == _components(customer_links + line_links)


@SLOW
@given(st.lists(TYPES, min_size=0, max_size=30))
def test_funnel_usage_keeps_missing_values_as_a_row(spark, values):
    df = table(spark, "raw_deals", [dict(raw_row(i, None), pipeline=v) for i, v in enumerate(values)])
    got = {r.pipeline: r.deal_count for r in P.funnel_usage(df, "pipeline").collect()}
    expected = Counter(None if v is None else v.rstrip(" ") for v in values)
    assert got == dict(expected)
    assert sum(got.values()) == len(values)
