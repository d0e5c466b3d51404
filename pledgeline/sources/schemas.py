"""Source table schemas: column names and Spark types, in stored order."""

# One row per order line and container, with the flags that upstream jobs set.
STAGING_LINES = {
    "num_cmd": "bigint",
    "date_cre_cmd": "date",
    "heure_cre_cmd": "string",
    "num_ett": "string",
    "num_art": "bigint",
    "customer_order_line_number": "bigint",
    "id_unique_contenant": "string",
    "numero_contenant": "string",
    "code_entrepot": "string",
    "type_reservation": "string",
    "num_foucom": "bigint",
    "retard_non_annule": "int",
    "retard_non_annule_j1": "int",
    "retard_non_annule_j2": "int",
    "retard_non_annule_j3": "int",
    "retard_non_annule_j4": "int",
    "retard_non_annule_j5": "int",
    "date_generation_do": "timestamp_ntz",
    "datetime_generation_do": "timestamp_ntz",
    "cause_retard_generation_do": "int",
    "categorie_entrepot": "string",
    "date_livraison_entrepot_prevu": "timestamp_ntz",
    "date_reception_entrepot": "timestamp_ntz",
    "date_liv_initiale": "date",
    "cod_blocage": "string",
    "nb_jour_blocage": "int",
    "cause_stock_bloque": "string",
    "cause_it_date_oms": "int",
    "cause_it_sourced": "int",
    "top_back_ordered": "int",
    "cause_appro_produit_sur_stock": "int",
    "datetime_creation_allocation": "timestamp_ntz",
    "date_valid_cmd": "timestamp_ntz",
    "nb_ligne_commande": "bigint",
    "top_annulation": "int",
    "top_retard_expedito": "int",
    "canal_origine": "string",
    "cod_atprep": "string",
    "top_do_annule": "int",
    "cause_retard_valorisation": "int",
    "cause_retard_en_preparation": "int",
    "retard_en_sortie": "int",
    "datetime_preparation_started": "timestamp_ntz",
    "date_cutoff": "date",
    "heure_cutoff": "string",
    "datetime_expedition": "timestamp_ntz",
    "cause_en_balance_entrepot_ou_transport": "int",
    "top_transport_absence_donnee_expedito": "int",
    "top_cause_tpt_desynchro_flux": "int",
    "top_cause_tpt_consignation": "bigint",
    "top_cause_tpt_expedition_manquante": "int",
    "top_cause_tpt_delai_prise_en_charge": "int",
    "top_cause_tpt_delai_prise_rendez_vous": "int",
    "top_cause_tpt_client": "int",
    "top_cause_tpt_avarie": "int",
    "nom_transporteur_agg": "string",
    "tr_datetime_expedition_wms": "timestamp_ntz",
    "delai_livraison_post_do": "int",
    "delai_contractuel_expedition": "int",
    "datetime_livraison": "timestamp_ntz",
    "commentaire": "string",
}

# Incremental extracts: the current rows of each new or changed order.
STAGING_UPDATES = {**STAGING_LINES, "extract_ts": "timestamp_ntz"}

# Snapshots of order headers in the order management system (OMS).
OMS_ORDERS = {
    "purchase_orders_id": "bigint",
    "tc_purchase_orders_id": "string",
    "num_bu": "string",
    "partition_date": "timestamp_ntz",
}

# Snapshots of order lines.
OMS_ORDER_LINES = {
    "purchase_orders_id": "bigint",
    "purchase_orders_line_item_id": "bigint",
    "tc_po_line_id": "string",
    "created_dttm": "timestamp_ntz",
    "sku": "string",
    "partition_date": "timestamp_ntz",
}

# Stock reservations, zero or more per order line.
OMS_ALLOCATIONS = {
    "a_orderid": "string",
    "a_orderlineid": "string",
    "a_createddate": "timestamp_ntz",
    "a_invobjectid": "string",
    "partition_date": "timestamp_ntz",
}

# Delivery hour for each weekday, by store, supplier and flow type.
SUPPLIER_CADENCE = {
    "magasin": "bigint",
    "code_fournisseur": "bigint",
    "type_flux": "string",
    "heure_liv__lundi": "int",
    "heure_liv__mardi___": "int",
    "heure_liv__mercredi": "int",
    "heure_liv__jeudi": "int",
    "heure_liv__vendredi": "int",
}

# Public holiday dates.
PUBLIC_HOLIDAYS = {
    "jour_ferie": "date",
}

SCHEMAS = {
    "staging_lines": STAGING_LINES,
    "staging_updates": STAGING_UPDATES,
    "oms_orders": OMS_ORDERS,
    "oms_order_lines": OMS_ORDER_LINES,
    "oms_allocations": OMS_ALLOCATIONS,
    "supplier_cadence": SUPPLIER_CADENCE,
    "public_holidays": PUBLIC_HOLIDAYS,
}

STAGING_COLUMNS = tuple(STAGING_LINES)


def schema_ddl(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(
        f"{column} {spark_type}" for column, spark_type in SCHEMAS[table].items()
    )
