"""Compare reports on synthetic orders with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from pledgeline.jobs import JOBS
from tests.awkward_rows import BOUGHT
from tests.support import assert_same_rows, write_sources
from tests.test_promise_job import LATE_PURCHASE, MONDAY, LATE_RELEASE, make_line

ON_TIME = {"top_retard_expedito": 0, "retard_non_annule": 0}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_sources(tmp_path, **tables))


def test_weekly_promise_rate(run):
    sunday = date(2021, 6, 27)
    monday = date(2021, 6, 28)
    lines = [
        make_line(1, date_liv_initiale=sunday),
        make_line(2, **ON_TIME),
        make_line(3, top_annulation=1),
        make_line(4, top_cause_tpt_client=1),
        make_line(None),
        *(
            make_line(5, line_number, date_liv_initiale=day)
            for line_number, day in enumerate((sunday, monday))
        ),
        make_line(6, top_annulation=1, date_liv_initiale=date(2021, 7, 19)),
        make_line(7, top_annulation=1, date_liv_initiale=date(2021, 7, 26)),
    ]
    expected = [
        (date(2021, 6, 21), 4, 1, 1, 2 / 3, 2 / 3),
        (monday, 1, 0, 1, 0.0, 0.5),
        (date(2021, 7, 19), 1, 1, 0, None, 0.0),
        (date(2021, 7, 26), 1, 1, 0, None, None),
    ]
    assert_same_rows(run("weekly_promise_rate", staging_lines=lines), expected)


def test_late_order_blame(run):
    lines = [
        *(
            make_line(1, 1, top_do_annule=1),
            make_line(1, 2, top_back_ordered=1),
            make_line(1, 3, **ON_TIME),
            make_line(1, 4, **ON_TIME),
        ),
        *(
            make_line(2, 1, commentaire="one"),
            make_line(2, 1, commentaire="other"),
            make_line(2, 2, top_cause_tpt_avarie=1),
        ),
        *(make_line(3), make_line(3, 2, top_annulation=1)),
        make_line(4, num_ett=None),
    ]
    expected = [
        ("380", 1, MONDAY, 7, 0, 1, 0, 1, 0, None),
        ("380", 2, MONDAY, 35, 0, 0, 0, 0, 3, "TPT"),
    ]
    assert_same_rows(run("late_order_blame", staging_lines=lines), expected)


def test_culprit_supplier_impact(run):
    lines = [
        *(
            make_line(1, 1, **LATE_RELEASE),
            make_line(1, 1, **LATE_RELEASE),
            make_line(1, 2, **LATE_RELEASE),
        ),
        *(
            make_line(1, line_number, num_foucom=supplier, **LATE_PURCHASE)
            for line_number, supplier in ((3, 7), (4, 7), (5, None))
        ),
        *(
            make_line(2, 1, **LATE_RELEASE),
            make_line(2, 2, num_foucom=7, **LATE_PURCHASE),
        ),
        *(
            make_line(3, 1, **LATE_RELEASE),
            make_line(3, 1, num_foucom=8, **LATE_PURCHASE),
        ),
        *(
            make_line(4, 1, **LATE_RELEASE),
            make_line(4, 2, num_foucom=9, code_entrepot="E02", **LATE_PURCHASE),
        ),
    ]
    assert_same_rows(
        run("culprit_supplier_impact", staging_lines=lines),
        [(7, 3, 3, 2), (None, 1, 2, 1)],
    )


def test_next_supplier_slot(run):
    route = {"magasin": 380, "code_fournisseur": 7, "type_flux": "CC"}
    cadence = [
        route | {"heure_liv__lundi": 10, "heure_liv__jeudi": 24},
        route | {"heure_liv__lundi": 8, "heure_liv__vendredi": 0},
        route | {"type_flux": "cc", "heure_liv__mercredi": 9},
    ]
    order_times = ["9:59:59", "10:00:00", "24:00:00"]
    lines = [
        make_line(
            order_number,
            type_reservation=BOUGHT,
            num_foucom=7,
            heure_cre_cmd=order_time,
        )
        for order_number, order_time in enumerate(order_times)
    ]
    slots_df = run(
        "next_supplier_slot",
        staging_lines=[
            *lines,
            make_line(3, type_reservation=BOUGHT),
            make_line(4, num_foucom=7),
        ],
        supplier_cadence=cadence,
        public_holidays=[{"jour_ferie": date(2021, 6, 14)}],
    )
    expected = [
        (0, datetime(2021, 6, 7, 10)),
        (1, datetime(2021, 6, 21, 8)),
        (2, None),
        (3, None),
    ]
    assert_same_rows(slots_df.select("num_cmd", "next_slot"), expected)


def test_warehouse_incident_spells(run):
    order_numbers = count()

    def make_shipped_lines(warehouse, day_offset, num_lines, num_missed):
        cutoff = datetime(2021, 6, 1, 12) + timedelta(day_offset)
        cutoff_fields = {
            "code_entrepot": warehouse,
            "date_cutoff": cutoff.date(),
            "heure_cutoff": "12:00:00",
        }
        return [
            make_line(
                next(order_numbers),
                datetime_expedition=cutoff + timedelta(0, n < num_missed),
                **cutoff_fields
            )
            for n in range(num_lines)
        ]

    lines = [
        *(
            *make_shipped_lines("spell", 0, 10, 1),
            *make_shipped_lines("spell", 1, 4, 1),
            *make_shipped_lines("spell", 5, 3, 1),
            *make_shipped_lines("spell", 6, 2, 0),
        ),
        *(
            *make_shipped_lines("exactly twice", 0, 6, 1),
            *make_shipped_lines("exactly twice", 1, 3, 1),
        ),
        *(
            *make_shipped_lines("28 days", 0, 1, 0),
            *make_shipped_lines("28 days", 28, 1, 1),
        ),
        *(
            *make_shipped_lines("29 days", 0, 1, 0),
            *make_shipped_lines("29 days", 29, 1, 1),
        ),
    ]
    expected = [
        ("spell", date(2021, 6, 2), date(2021, 6, 6), 2, 7, 2),
        ("28 days", date(2021, 6, 29), date(2021, 6, 29), 1, 1, 1),
    ]
    assert_same_rows(run("warehouse_incident_spells", staging_lines=lines), expected)


def test_carrier_scorecard(run):
    def make_parcel_line(parcel_id, carrier, delivered_at, **overrides):
        timestamps = {
            "datetime_expedition": datetime(2021, 6, 11, 12),
            "datetime_livraison": delivered_at,
        }
        return make_line(
            1,
            id_unique_contenant=parcel_id,
            nom_transporteur_agg=carrier,
            **(ON_TIME | timestamps | overrides)
        )

    lines = [
        make_parcel_line("same day", "A", datetime(2021, 6, 11, 12)),
        make_parcel_line(
            "over a long weekend", "A", datetime(2021, 6, 15), retard_non_annule=2
        ),
        make_parcel_line("two rows", "A", datetime(2021, 6, 16)),
        make_parcel_line(
            "two rows",
            "A",
            None,
            datetime_expedition=datetime(2021, 7, 1),
            top_cause_tpt_avarie=1,
        ),
        make_parcel_line("slow", "A", datetime(2021, 6, 22)),
        make_parcel_line("back in time", None, datetime(2021, 6, 11, 11)),
        make_parcel_line(None, "B", datetime(2021, 6, 22)),
    ]
    scorecard_df = run(
        "carrier_scorecard",
        staging_lines=lines,
        public_holidays=[{"jour_ferie": date(2021, 6, 14)}],
    )
    assert_same_rows(
        scorecard_df,
        [
            ("A", date(2021, 6, 1), 4, 1, 1, 1, 6),
            (None, date(2021, 6, 1), 1, 0, 0, None, None),
        ],
    )


def test_stream_unreserved_in_hour(run):
    created_at = datetime(2021, 6, 7, 9, 30, 20)
    allocation_cases = [
        (created_at, "ST1"),
        (datetime(2021, 6, 7, 10, 30, 59), "ST1"),
        (datetime(2021, 6, 7, 10, 31), "ST1"),
        (datetime(2021, 6, 7, 9, 30, 19), "ST1"),
        (None, "ST1"),
        (created_at, None),
    ]
    order_lines = [
        {
            "purchase_orders_id": 1,
            "purchase_orders_line_item_id": n,
            "created_dttm": created_at,
        }
        for n in range(7)
    ]
    allocations = [
        {
            "a_orderid": " +01",
            "a_orderlineid": str(n),
            "a_createddate": allocated_at,
            "a_invobjectid": inventory_id,
        }
        for n, (allocated_at, inventory_id) in enumerate(allocation_cases)
    ]
    unreserved_df = run(
        "stream_unreserved_in_hour",
        oms_order_lines=order_lines * 2,
        oms_allocations=allocations,
    )
    assert_same_rows(unreserved_df, [(1, n, created_at) for n in range(2, 7)])


def test_promise_early_warning(run):
    today = date(2022, 3, 31)
    default_promise_date = date(2022, 4, 5)

    def make_pending_line(
        order_number,
        line_number,
        lead_days,
        promise_date=default_promise_date,
        **overrides
    ):
        return make_line(
            order_number,
            line_number,
            date_liv_initiale=promise_date,
            delai_contractuel_expedition=lead_days,
            **overrides
        )

    due_monday = {"date_livraison_entrepot_prevu": datetime(2022, 4, 4, 8)}
    lines = [
        *(
            make_pending_line(1, 1, 2),
            make_pending_line(1, 1, 2),
            make_pending_line(1, 2, 1, **due_monday),
            make_pending_line(1, 3, None, **due_monday),
        ),
        *(
            make_pending_line(2, 1, 2),
            make_pending_line(2, 2, 2, top_annulation=1, **due_monday),
        ),
        make_pending_line(
            3, 1, 2, date_reception_entrepot=datetime(2022, 3, 30), **due_monday
        ),
        *(
            make_pending_line(4, 1, 1, today),
            make_pending_line(4, 2, 1, date(2022, 3, 30)),
        ),
    ]
    expected = [
        (
            "380",
            1,
            MONDAY,
            1,
            "E01",
            default_promise_date,
            date(2022, 4, 4),
            2,
            date(2022, 4, 6),
        ),
        ("380", 4, MONDAY, 1, "E01", today, today, None, date(2022, 4, 1)),
    ]
    assert_same_rows(run("promise_early_warning", staging_lines=lines), expected)


def test_staging_flag_drift(run):
    flags_by_month = {
        date(2020, 1, 1): (0, None),
        date(2021, 1, 1): (1, 2),
        date(2021, 2, 1): (1,),
    }
    lines = [
        make_line(order_number, date_liv_initiale=month, top_do_annule=flag)
        for month, flags in flags_by_month.items()
        for order_number, flag in enumerate(flags)
    ]
    drift = run("staging_flag_drift", staging_lines=lines * 2).collect()
    assert len(drift) == 3 * 26
    expected = zip(
        flags_by_month,
        [(2, 1, 0, 0, 0, None), (2, 0, 2, 2, 0, 2.0), (1, 0, 1, 2, 2, None)],
    )
    assert_same_rows(
        [row[1:] for row in drift if row[0] == "top_do_annule"],
        [(month, *metrics) for month, metrics in expected],
    )
