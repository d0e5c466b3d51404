"""Test the promise job on a small set of synthetic orders whose verdicts can be verified by hand."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime

import pytest

from pledgeline.operators.rule_list import Rule
from pledgeline.plans.purchase_delay import Lookups, oa_delay_cause
from pledgeline.plans.responsibility import line_responsibility, warehouse_rules
from pledgeline.plans.rules import standard_rules
from pledgeline.plans.run import DEFAULT_RUN
from pledgeline.plans.verdicts import (
    LATE_MEASURE,
    LATE_ORDER_ID,
    promise_lines,
    build_published_rows,
)
from pledgeline.quality.audit import build_audit_rows, late_counts
from pledgeline.reports.rule_studies import cutoff_grace_comparison, rule_shadowing
from pledgeline.sources.tables import read_table
from tests.awkward_rows import BOUGHT, ON_HAND
from tests.support import write_sources

MONDAY = date(2021, 6, 7)
SNAPSHOT = {"partition_date": datetime(2021, 6, 7)}

ON_TIME_PURCHASE = {
    "type_reservation": BOUGHT,
    "date_livraison_entrepot_prevu": datetime(2021, 6, 10, 8),
    "date_reception_entrepot": datetime(2021, 6, 10, 17),
}
LATE_PURCHASE = ON_TIME_PURCHASE | {"date_reception_entrepot": datetime(2021, 6, 11)}
ALLOCATED_NEXT_HOUR = {"datetime_creation_allocation": datetime(2021, 6, 7, 10)}
LATE_RELEASE = {"cause_retard_generation_do": 1}


def make_line(order_id, line_number=1, **overrides):
    """Build a late, in-stock order line with no delay cause, then apply the column `overrides`."""
    return {
        "num_ett": "380",
        "num_cmd": order_id,
        "date_cre_cmd": MONDAY,
        "heure_cre_cmd": "09:59:00",
        "datetime_creation_allocation": datetime(2021, 6, 7, 9, 59, 30),
        "customer_order_line_number": line_number,
        "num_art": line_number,
        "id_unique_contenant": f"U{order_id}-{line_number}",
        "code_entrepot": "E01",
        "type_reservation": ON_HAND,
        "date_liv_initiale": date(2021, 6, 21),
        "retard_non_annule": 1,
        "top_retard_expedito": 1,
    } | overrides


def make_reservation_rows(order_id, *timestamps):
    """Build OMS rows with one entry for line 1 of the order per reservation timestamp."""
    line_keys = [
        {
            "purchase_orders_id": order_id,
            "purchase_orders_line_item_id": order_id * 10 + n,
        }
        for n in range(len(timestamps))
    ]
    return {
        "oms_orders": [
            {
                "purchase_orders_id": order_id,
                "tc_purchase_orders_id": f"001-380-{order_id}",
                "num_bu": "001",
            }
        ],
        "oms_order_lines": [
            line_key
            | {
                "tc_po_line_id": "1",
                "sku": "1",
                "created_dttm": datetime(2021, 6, 7, 10, n),
            }
            for n, line_key in enumerate(line_keys)
        ],
        "oms_allocations": [
            {
                "a_orderid": str(order_id),
                "a_orderlineid": str(order_id * 10 + n),
                "a_createddate": ts,
                "a_invobjectid": "OA1",
            }
            for n, ts in enumerate(timestamps)
        ],
    }


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    staging_rows = [
        *(make_line(1, 1, **LATE_RELEASE), make_line(1, 2, **LATE_PURCHASE)),
        *(make_line(2, 1, **LATE_RELEASE), make_line(2, 1, **LATE_PURCHASE, num_art=2)),
        *(
            make_line(3, 1, **LATE_RELEASE),
            make_line(3, 2, **LATE_PURCHASE, code_entrepot="E02"),
        ),
        *(
            make_line(4, 1, **LATE_RELEASE),
            make_line(4, 2, **LATE_PURCHASE, date_liv_initiale=date(2020, 11, 29)),
        ),
        *(
            make_line(5, 1, **LATE_RELEASE),
            make_line(5, 2, **ON_TIME_PURCHASE, **ALLOCATED_NEXT_HOUR),
        ),
        *(
            make_line(6, 1, **LATE_RELEASE, id_unique_contenant=None),
            make_line(6, 2, **LATE_PURCHASE),
        ),
        *(
            make_line(7, **LATE_PURCHASE, num_foucom=1),
            make_line(7, **LATE_PURCHASE, num_foucom=1),
        ),
        *(make_line(8, 1), make_line(8, 2, top_cause_tpt_client=1)),
        make_line(
            9,
            top_cause_tpt_client=1,
            top_do_annule=1,
            retard_non_annule=2,
            retard_non_annule_j1=1,
        ),
        *(make_line(10, 1), make_line(10, 2, top_annulation=1)),
        make_line(
            11,
            date_cutoff=MONDAY,
            heure_cutoff="15:00:00",
            datetime_expedition=datetime(2021, 6, 7, 15, 45),
        ),
    ]
    oms_tables = make_reservation_rows(
        7, datetime(2021, 6, 16, 6, 30), datetime(2021, 6, 16, 7)
    )
    return write_sources(
        tmp_path_factory.mktemp("cases"),
        staging_lines=staging_rows,
        supplier_cadence=[
            {
                "magasin": 380,
                "code_fournisseur": 1,
                "type_flux": "CC",
                "heure_liv__jeudi": 8,
            }
        ],
        public_holidays=[{"jour_ferie": date(2021, 6, 9)}],
        **{
            table: [row | SNAPSHOT for row in rows]
            for table, rows in oms_tables.items()
        },
    )


def group_by_order(df):
    rows_by_order = defaultdict(list)
    for row in df.orderBy("num_art", "delai_oa_cc").collect():
        rows_by_order[row.num_cmd].append(row)
    return rows_by_order


@pytest.fixture(scope="module")
def verdicts(spark, cases):
    return group_by_order(line_responsibility(spark, cases))


@pytest.fixture(scope="module")
def published(spark, cases):
    return promise_lines(spark, cases).checkpoint()


@pytest.mark.parametrize(
    ("order", "rules"),
    [
        pytest.param(1, [16, 10], id="a late purchase holds up its sibling"),
        pytest.param(2, [35, 10], id="but not a row of its own line"),
        pytest.param(3, [35, 10], id="nor a line in another warehouse"),
        pytest.param(4, [16], id="a culprit outside the window still counts"),
        pytest.param(
            5, [8, 35], id="an allocation one minute into the next hour is an IT fault"
        ),
        pytest.param(6, [35, 10], id="a line without a container gets no evidence"),
    ],
)
def test_attributes_delays_caused_by_sibling_lines(verdicts, order, rules):
    """The late purchase lines also have no reservation, so they match rule 10."""
    assert [row.rule_no for row in verdicts[order]] == rules


def test_two_first_reservations_yield_two_verdicts_and_overnight_delay_is_one_day_shorter(
    verdicts,
):
    actual = [
        (row.delai_oa_cc, row.cause_dispo_retard_oa, row.rule_no) for row in verdicts[7]
    ]
    assert actual == [(5, 0, 12), (6, 1, 10)]


def test_unreserved_line_delay_is_measured_to_run_timestamp(spark, cases):
    delays_df = oa_delay_cause(
        spark, cases, replace(DEFAULT_RUN, clock=datetime(2021, 6, 14, 6))
    )
    assert delays_df.filter("num_cmd = 11").select(
        "delai_oa_cc", "cause_dispo_retard_oa"
    ).collect() == [(4, 3)]


def test_order_is_not_late_with_cancellation_or_customer_choice_verdict(published):
    rows_by_order = group_by_order(published)
    late_ids = {
        order_id: [row[LATE_ORDER_ID] for row in rows_by_order[order_id]]
        for order_id in (8, 9, 10)
    }
    assert late_ids == {8: [None, None], 9: ["380-9-2021-06-07"], 10: [None, None]}
    assert [row[LATE_MEASURE] for row in rows_by_order[8]] == [1, 0]


def test_delay_threshold_measures_use_base_value_unless_own_flags_is_set(
    spark, cases, published
):
    lookups = Lookups.read(spark, cases, DEFAULT_RUN)
    own_flags_df = build_published_rows(
        read_table(spark, cases, "staging_lines"), lookups, DEFAULT_RUN, own_flags=True
    )
    measures = (LATE_MEASURE, f"{LATE_MEASURE}_j1", f"{LATE_MEASURE}_j2")
    assert [
        df.filter("num_cmd = 9").select(*measures).first()
        for df in (published, own_flags_df)
    ] == [(2, 2, 0), (2, 1, 0)]


def test_audit_counts_selected_orders(published):
    assert late_counts(
        build_audit_rows(published, ["380-1-2021-06-07", "380-8-2021-06-07"])
    ).first() == (4, 2, 3, 1)


@pytest.mark.parametrize(("grace", "rules"), [(44, [22]), (45, [])])
def test_cutoff_grace_period_boundary(spark, cases, grace, rules):
    faults_df = warehouse_rules(
        spark, cases, replace(DEFAULT_RUN, rules=standard_rules(grace))
    )
    assert [row.rule_no for row in faults_df.filter("num_cmd = 11").collect()] == rules


def test_shared_test_data_covers_every_reachable_rule(spark, sources):
    assert [
        row.rule_no
        for row in rule_shadowing(spark, sources).filter("n_won = 0").collect()
    ] == [23]


def test_grace_comparison_uses_rules_from_run_config(spark, tmp_path):
    missed_cutoff = {
        "date_cutoff": MONDAY,
        "heure_cutoff": "12:00:00",
        "datetime_expedition": datetime(2021, 6, 7, 12, 45),
    }
    source_dir = write_sources(
        tmp_path,
        staging_lines=[
            make_line(1, canal_origine="TEL"),
            make_line(2, **missed_cutoff),
        ],
    )
    custom_rules = DEFAULT_RUN.rules.insert_after(
        3, Rule(40, "VENTE - Téléphone", "canal_origine = 'TEL'")
    )
    transitions_df = cutoff_grace_comparison(
        spark, source_dir, replace(DEFAULT_RUN, rules=custom_rules)
    )
    assert sorted(transitions_df.collect()) == [(22, 35, 1), (40, 40, 1)]
