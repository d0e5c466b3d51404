-- The published label of each rule.
FROM (VALUES
    (1, 'Annulation Ligne'),
    (2, 'OK - Ligne à l''heure'),
    (3, 'VENTE - Blocage payement commande'),
    (4, 'IT -Appel ATP KO'),
    (5, 'VENTE - Forçage date livraison'),
    (6, 'IT - Calcul de la promesse'),
    (7, 'IT - Rupture entrepôt écart stock WMS OMS'),
    (8, 'IT - Dommage collateral'),
    (9, 'DISPO - Cause Autres'),
    (10, 'DISPO - Cause retard OA'),
    (11, 'DISPO - IT date de livraison four > promesse'),
    (12, 'DISPO - Retard livraison'),
    (13, 'DISPO - retard stock bloqué APPRO'),
    (14, 'DISPO - retard stock bloqué FOUR'),
    (15, 'DISPO Cause retard génération DO'),
    (16, 'DISPO - Cause dommage collateral rupture associée'),
    (17, 'ENT - Non servis (DO annulé)'),
    (18, 'ENT - Retard en entrée'),
    (19, 'ENT - Retard en préparation'),
    (20, 'ENT - Retard stock bloqué cause opélog'),
    (21, 'ENT - Retard préparation non démarrée (DO disponible)'),
    (22, 'ENT - Retard en sortie (pb FIFO ou manque affrètement)'),
    (23, 'ENT - Retard en sortie (pb FIFO ou manque affrètement)'),
    (24, 'IT - Perte de données expédition'),
    (25, 'TPT 1 - Désynchro expé WMS vs envoi EDI Expedito'),
    (26, 'TPT 2.1 - Consignation>12h'),
    (27, 'TPT 2.2 - Retard intégration EDI>1h'),
    (28, 'TPT 2.3 - Evt OK EDI non intégré'),
    (29, 'TPT 3 - Bippé non chargé'),
    (30, 'TPT 4 - Cause Délai prise en charge'),
    (31, 'TPT 5 - Délai Transporteur prise de rendez-vous'),
    (32, 'TPT 6 - Choix Client'),
    (33, 'TPT 7 - Casses / Pertes / ...'),
    (34, 'ENT - Retard préparation non démarrée (DO disponible)'),
    (35, 'TPT 8 - Retard Acheminement')
) AS labels(rule_no, responsabilite)
