"""Business rules, in priority order, that assign responsibility for an order line.

Conditions reference staging columns and the derived columns in `plans.facts`. Labels match the business's
published values exactly, including spelling, and a label's first word is the responsible party.
"""

import re

from pledgeline.operators.rule_list import Rule, RuleList

CUSTOMER_CHOICE = "TPT 6 - Choix Client"
PICKING_NOT_STARTED = "ENT - Retard préparation non démarrée (DO disponible)"
LATE_EXIT = "ENT - Retard en sortie (pb FIFO ou manque affrètement)"

PARTY = "substring_index(responsabilite, ' ', 1)"
PARTIES_AT_FAULT = ("VENTE", "IT", "DISPO", "ENT", "TPT")

BLOCKED_BY_SUPPLIER = "Cause stock bloqué fournisseur"

# Legacy grace period after the shipping cutoff; the current rules allow none.
FORMER_GRACE_MINUTES = 45

SALES_AND_IT_RULES = range(1, 9)
SUPPLY_RULES = range(9, 17)
WAREHOUSE_RULES = range(17, 24)
TRANSPORT_RULES = range(24, 36)


def standard_rules(cutoff_grace_minutes: int = 0) -> RuleList:
    """Build the 35 current rules. The last is a catch-all, so every line is classified.

    Goods shipped up to `cutoff_grace_minutes` after their cutoff do not count as having missed it.
    """
    return RuleList(
        (*_sales_and_it(), *_supply(), *_warehouse(cutoff_grace_minutes), *_transport())
    )


def missed_cutoff(grace_minutes: int = 0) -> str:
    """Return a SQL predicate for goods shipped after their cutoff plus the grace period."""
    return f"datetime_expedition > cutoff_at + INTERVAL {grace_minutes:d} MINUTES"


def with_cutoff_grace(rules: RuleList, grace_minutes: int) -> RuleList:
    """Return `rules` with the grace period replaced in every `missed_cutoff` predicate, preserving other edits."""
    cutoff_pattern = re.compile(re.escape(missed_cutoff(0)).replace("0", "-?[0-9]+"))
    return rules.reword(
        rules.numbers,
        lambda condition: cutoff_pattern.sub(missed_cutoff(grace_minutes), condition),
    )


def _sales_and_it() -> list[Rule]:
    wrong_promise = "cause_it_date_oms = 1"
    wrong_promise_in_store = f"{wrong_promise} AND canal_origine = 'MAG'"
    return [
        Rule(1, "Annulation Ligne", "top_annulation = 1"),
        Rule(2, "OK - Ligne à l'heure", "top_retard_expedito = 0"),
        Rule(3, "VENTE - Blocage payement commande", "payment_minutes > 60"),
        Rule(
            4,
            "IT -Appel ATP KO",
            f"{wrong_promise_in_store} AND cod_atprep IS NOT NULL",
        ),
        Rule(
            5,
            "VENTE - Forçage date livraison",
            f"{wrong_promise_in_store} AND cod_atprep IS NULL",
        ),
        Rule(6, "IT - Calcul de la promesse", wrong_promise),
        Rule(7, "IT - Rupture entrepôt écart stock WMS OMS", "top_back_ordered = 1"),
        Rule(8, "IT - Dommage collateral", evidence="it_dommage_collateral = 1"),
    ]


def _supply() -> list[Rule]:
    def build_bought_to_order_rule(
        number: int, label: str, condition: str, evidence: str | None = None
    ) -> Rule:
        return Rule(number, label, f"bought_to_order AND {condition}", evidence)

    def build_blocked_condition(reason: str) -> str:
        return f"unblocked_late AND cause_stock_bloque = '{reason}'"

    return [
        build_bought_to_order_rule(9, "DISPO - Cause Autres", "third_party_warehouse"),
        build_bought_to_order_rule(
            10,
            "DISPO - Cause retard OA",
            "received_late",
            evidence="cause_dispo_retard_oa > 0",
        ),
        build_bought_to_order_rule(
            11, "DISPO - IT date de livraison four > promesse", "planned_past_promise"
        ),
        build_bought_to_order_rule(12, "DISPO - Retard livraison", "received_late"),
        build_bought_to_order_rule(
            13,
            "DISPO - retard stock bloqué APPRO",
            build_blocked_condition("Cause stock bloqué Appro"),
        ),
        build_bought_to_order_rule(
            14,
            "DISPO - retard stock bloqué FOUR",
            build_blocked_condition(BLOCKED_BY_SUPPLIER),
        ),
        build_bought_to_order_rule(
            15, "DISPO Cause retard génération DO", "released_late"
        ),
        Rule(
            16,
            "DISPO - Cause dommage collateral rupture associée",
            evidence="cause_dmg_coll_rupt_asso = 1",
        ),
    ]


def _warehouse(cutoff_grace_minutes: int) -> list[Rule]:
    shipped_late = missed_cutoff(cutoff_grace_minutes)
    max_blocked_days = "if(cause_stock_bloque = 'Cause stock bloqué entrepôt', 0, 1)"
    blocked_too_long = (
        f"cause_stock_bloque IS NOT NULL AND nb_jour_blocage > {max_blocked_days}"
    )
    picked_late = (
        "(preparation_wait_hours > 24 OR datetime_preparation_started > cutoff_at)"
    )
    return [
        Rule(17, "ENT - Non servis (DO annulé)", "top_do_annule = 1"),
        Rule(18, "ENT - Retard en entrée", "cause_retard_valorisation = 1"),
        Rule(19, "ENT - Retard en préparation", "cause_retard_en_preparation = 1"),
        Rule(
            20,
            "ENT - Retard stock bloqué cause opélog",
            f"retard_en_sortie = 1 AND {blocked_too_long}",
        ),
        Rule(21, PICKING_NOT_STARTED, f"{shipped_late} AND {picked_late}"),
        Rule(22, LATE_EXIT, shipped_late),
        # Always shadowed by rule 22; kept so that its matches can still be counted.
        Rule(
            23,
            LATE_EXIT,
            f"{shipped_late} AND cause_en_balance_entrepot_ou_transport = 1",
        ),
    ]


def _transport() -> list[Rule]:
    return [
        Rule(
            24,
            "IT - Perte de données expédition",
            "top_transport_absence_donnee_expedito = 1",
        ),
        Rule(
            25,
            "TPT 1 - Désynchro expé WMS vs envoi EDI Expedito",
            "top_cause_tpt_desynchro_flux = 1",
        ),
        Rule(26, "TPT 2.1 - Consignation>12h", "top_cause_tpt_consignation = 1"),
        Rule(
            27, "TPT 2.2 - Retard intégration EDI>1h", "top_cause_tpt_consignation = 2"
        ),
        Rule(28, "TPT 2.3 - Evt OK EDI non intégré", "top_cause_tpt_consignation = 3"),
        Rule(29, "TPT 3 - Bippé non chargé", "top_cause_tpt_expedition_manquante = 1"),
        Rule(
            30,
            "TPT 4 - Cause Délai prise en charge",
            "top_cause_tpt_delai_prise_en_charge = 1",
        ),
        Rule(
            31,
            "TPT 5 - Délai Transporteur prise de rendez-vous",
            "top_cause_tpt_delai_prise_rendez_vous = 1",
        ),
        Rule(32, CUSTOMER_CHOICE, "top_cause_tpt_client = 1"),
        Rule(33, "TPT 7 - Casses / Pertes / ...", "top_cause_tpt_avarie = 1"),
        Rule(
            34,
            PICKING_NOT_STARTED,
            "nom_transporteur_agg = 'En attente' AND tr_datetime_expedition_wms IS NULL",
        ),
        Rule(35, "TPT 8 - Retard Acheminement"),
    ]
