"""Synthetic edge-case rows for the source tables. Malformed strings are intentional.

Values have low cardinality, so ties, conflicts, shared containers and null keys are common.
Timestamps cluster around hour boundaries, a holiday, the run's window boundaries and the daylight
saving time gap. The data is skewed: one order accounts for about a third of the rows.
"""

from datetime import date, datetime, time, timedelta
from random import Random

import pyarrow as pa

from pledgeline.plans.cadence import DELIVERY_HOURS
from pledgeline.sources.schemas import STAGING_LINES
from tests.support import arrow_table

BOUGHT = "PO (stock futur)"
ON_HAND = "OH (on hand = sur site)"

ORDER_DATES = [
    date(2019, 12, 30),
    date(2020, 2, 25),
    date(2020, 11, 26),
    date(2021, 3, 28),
    date(2022, 3, 24),
]
CLOCK_TIMES = [
    time(0),
    time(1, 59, 59, 999_999),
    time(2, 0, 30),
    time(2, 30),
    time(3, 0, 59),
    time(3, 1),
    time(6, 30),
]
TIME_STRINGS = ["02:30:00"] * 6 + ["2:0:30", "1:59:59", "06:00:00", "23:59:59"]
MALFORMED_TIME_STRINGS = [
    "24:00:00",
    "2:60:00",
    "02:30",
    " 02:30:00",
    "02:30:00\n",
    "002:30:00",
    "02:30:00.5",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all seven source tables deterministically from the seed."""
    generator = _RowGenerator(seed)
    extract_times = [datetime(2022, 4, day, 5) for day in (1, 2, 3)]
    tables = {
        "staging_lines": [
            generator.staging_row(generator.order(60)) for _ in range(1500)
        ],
        "staging_updates": [
            generator.staging_row(generator.order(80, step=4))
            | {"extract_ts": generator.choice(extract_times)}
            for _ in range(200)
        ],
        "oms_orders": [
            generator.header(order_id) for order_id in range(1, 66) for _ in range(2)
        ],
        "oms_order_lines": [generator.order_line() for _ in range(900)],
        "oms_allocations": [generator.allocation() for _ in range(1200)],
        "supplier_cadence": [generator.cadence() for _ in range(30)],
        "public_holidays": [
            {"jour_ferie": day}
            for day in (
                None,
                date(2020, 11, 28),
                *(date(2021, 3, 29) + timedelta(offset) for offset in (0, 0, 1, 7, 14)),
            )
        ],
    }
    return {
        name: arrow_table(name, rows + generator.choices(rows, k=len(rows) // 8))
        for name, rows in tables.items()
    }


class _RowGenerator(Random):
    def pick(self, *values):
        """Return one of the values at random, or None with 4% probability."""
        return None if self.random() < 0.04 else self.choice(values)

    def order(self, stop: int, step: int = 1) -> int:
        return 1 if self.random() < 0.33 else self.randrange(1, stop, step)

    def day(self, order_number: int, *day_offsets: int) -> date | None:
        return self.pick(
            *(
                ORDER_DATES[(order_number + 2) % len(ORDER_DATES)] + timedelta(offset)
                for offset in day_offsets
            )
        )

    def moment(self, order_number: int, *day_offsets: int) -> datetime | None:
        day = self.day(order_number, *day_offsets)
        return day and datetime.combine(day, self.choice(CLOCK_TIMES))

    def snapshot_day(self) -> datetime:
        days = [
            (2019, 12, 31),
            (2020, 1, 1),
            (2021, 3, 28),
            (2021, 12, 31),
            (2022, 1, 1),
            (2022, 2, 28),
            (2022, 3, 1),
        ]
        return datetime(*self.choice(days))

    def integer_text(self, number: int) -> str | None:
        if self.random() < 0.08:
            return self.choice(
                [
                    f"{number}.0",
                    f"\t{number}",
                    f"{number}\n",
                    f"{number}e0",
                    "٣",
                    "9" * 19,
                    "+",
                    "",
                ]
            )
        return self.pick(
            *[str(number)] * 4, f" {number} ", f"+{number}", f"{number:025d}"
        )

    def time_text(self) -> str | None:
        return self.pick(
            *(MALFORMED_TIME_STRINGS if self.random() < 0.1 else TIME_STRINGS)
        )

    def staging_row(self, order_number: int) -> dict:
        flags = {
            name: self.pick(*[0] * 16, 1, 2)
            for name, dtype in STAGING_LINES.items()
            if dtype == "int"
        }
        release_date = self.day(order_number, 0, 0, 0, 1)
        return flags | {
            "num_cmd": self.pick(order_number),
            "date_cre_cmd": self.day(order_number, *[0] * 15, 1),
            "heure_cre_cmd": self.time_text(),
            "num_ett": self.pick(*["380"] * 30, "042", "042", "42", " 380", "WEB", ""),
            "num_art": self.pick(1, 2, 3),
            "customer_order_line_number": self.pick(1, 1, 2, 3),
            "id_unique_contenant": self.pick(
                f"A{order_number}", f"a{order_number}", f"B{self.randrange(9)}", ""
            ),
            "numero_contenant": self.pick("C1", "C2", None),
            "code_entrepot": self.pick("E01", "E01", "E01", "e01"),
            "type_reservation": self.pick(*[BOUGHT, ON_HAND] * 5, f"{BOUGHT} ", ""),
            "num_foucom": self.pick(*range(1, 9)),
            "retard_non_annule": self.pick(1, 1, 1, 0, 2, -1),
            "date_generation_do": self.pick(
                release_date and datetime.combine(release_date, time()), None
            ),
            "datetime_generation_do": self.moment(order_number, 0, 1, 6),
            "cause_retard_generation_do": self.pick(0, 0, 1),
            "categorie_entrepot": self.pick(*["National"] * 9, "Autres"),
            "date_livraison_entrepot_prevu": self.moment(order_number, 2, 3),
            "date_reception_entrepot": self.moment(order_number, 1, 2, 2, 3),
            "date_liv_initiale": self.day(order_number, -1, 3, 4, 4, 5, 9, 40),
            "cod_blocage": self.pick("BA", "", None),
            "nb_jour_blocage": self.pick(-1, 0, 1, 2, 2**31 - 1),
            "cause_stock_bloque": self.pick(
                *(
                    f"Cause stock bloqué {cause}"
                    for cause in ("Appro", "fournisseur", "entrepôt", "entrepôt")
                )
            ),
            "datetime_creation_allocation": self.moment(order_number, 0),
            "date_valid_cmd": self.moment(order_number, 0, 1),
            "nb_ligne_commande": (
                self.pick(*[order_number % 5] * 12, 9) if order_number % 7 else None
            ),
            "top_annulation": self.pick(*[0] * 40, 1),
            "top_retard_expedito": (
                self.pick(1, 1, 1, 0, 2) if order_number % 3 else self.pick(0)
            ),
            "canal_origine": self.pick("MAG", "MAG", "mag"),
            "cod_atprep": self.pick("A1", None),
            "retard_en_sortie": self.pick(0, 0, 1),
            "datetime_preparation_started": self.moment(order_number, 0, 1, 2),
            "date_cutoff": self.day(order_number, 0, 1, 2, 30),
            "heure_cutoff": self.time_text(),
            "datetime_expedition": self.pick(self.moment(order_number, 0, 1, 2)),
            "top_cause_tpt_consignation": self.pick(*[0] * 9, 1, 2, 3, 4),
            "top_cause_tpt_client": self.pick(0, 0, 0, 1),
            "nom_transporteur_agg": self.pick("En attente", "Zéphyr", "Zéphyr"),
            "tr_datetime_expedition_wms": self.pick(self.moment(order_number, 1), None),
            "delai_livraison_post_do": self.pick(-1, 0, 1, 2),
            "delai_contractuel_expedition": self.pick(
                0, 1, 2, 3, 7, 1000, 1001, -(2**31)
            ),
            "datetime_livraison": self.moment(order_number, 0, 2, 4, 5, 12, 400),
            "commentaire": self.pick(None, "", 'two\nlines, "quoted" 🚚'),
        }

    def header(self, order_id: int) -> dict:
        order_number = order_id % 60
        edge_case_codes = [
            f"001-{store}-{order_number}"
            for store in ("042", "OC-", "oc-", " 42", "4x2")
        ]
        edge_case_codes += [
            f"001-380-{suffix}"
            for suffix in (
                f"SIMU{order_number}",
                f"LS{order_number}",
                f"ls{order_number}",
                f" 0{order_number}",
                "",
            )
        ]
        edge_case_codes += [
            f"00é-380-{order_number}",
            "001-380",
            "001-38",
            "",
            "001-380-" + "9" * 20,
        ]
        return {
            "purchase_orders_id": order_id,
            "tc_purchase_orders_id": self.pick(
                f"001-380-{order_number}",
                f"001-380-{order_number}",
                self.choice(edge_case_codes),
            ),
            "num_bu": self.pick(*["001"] * 12, "002"),
            "partition_date": self.snapshot_day(),
        }

    def order_line(self) -> dict:
        order_id = self.order(66)
        line = self.randint(1, 3)
        format_variants = [
            f"{line}.0",
            f" 0{line} ",
            f"{line - 1}.5",
            f"{line}.4{'9' * 45}",
            f"{line}:1",
            f"-{line}.5",
        ]
        malformed = [f"{line}.", ".5", f"{line},0", f"{line}e0", "", f"{2**63 - 1}.5"]
        return {
            "purchase_orders_id": order_id,
            "purchase_orders_line_item_id": order_id * 10
            + line
            + self.choice([0, 0, 3]),
            "tc_po_line_id": self.pick(
                *[str(line)] * 5,
                self.choice(format_variants),
                self.choice(format_variants + malformed),
            ),
            "created_dttm": self.moment(order_id, 0),
            "sku": self.integer_text(self.randint(1, 3)),
            "partition_date": self.snapshot_day(),
        }

    def allocation(self) -> dict:
        order_id = self.order(66)
        purchase_order_ref = f"OA{(order_id * 37) % 67 + self.randint(0, 1)}"
        return {
            "a_orderid": self.integer_text(order_id),
            "a_orderlineid": self.integer_text(order_id * 10 + self.randint(1, 6)),
            "a_createddate": self.moment(order_id, 0, 6, 7, 9, 12, 15),
            "a_invobjectid": self.pick(
                "ST1", "ST￮", "ST😀", "oa1", purchase_order_ref, purchase_order_ref
            ),
            "partition_date": self.snapshot_day(),
        }

    def cadence(self) -> dict:
        return {
            "magasin": self.pick(380, 380, 42),
            "code_fournisseur": self.pick(*range(1, 8)),
            "type_flux": self.pick("CC", "CC", "CC", "cc", "CC "),
        } | {
            hour_column: self.pick(*[0] * 12, 2, 6, 23, 24, -1)
            for hour_column in DELIVERY_HOURS.values()
        }
