"""Rule-based classifiers of the obligation model, as native Spark expressions (``when`` / ``like`` chains).

The rules are data (ordered tables below) turned into one CASE expression, so they run inside whole-stage codegen
and can be replaced by local rule tables without touching the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal status of an owner / obliged party: (rule number, label, LIKE patterns), first match wins, matching is
# case-sensitive on the stored text; '%' stands for any text. Rule 5 catches every remaining name holding an 'M'.
OWNER_STATUS_RULES: list[tuple[int, str, list[str]]] = [
    (1, "Communal", ["%COMMUNE%", "%MAIRIE%"]),
    (2, "EPCI", [
        "%COMMUNAUTE%", "%COM COM%", "%CC %", "%COMMUN URBAIN%", "%METROPOLE%", "%AGGLOMERATION%",
        "%SAN OUEST PROVENCE%",
    ]),
    (3, "Departemental", ["%DEPARTEMENT%", "%CONSEIL GENERAL%"]),
    (4, "Etat", [
        "%ETAT%", "%OFFICE NATIONAL DES FORETS%", "%DOUANES%",
        "%DIRECTION REGIONALE DE L'ENVIRONNEMENT DE L'AMENAGEMENT%",
        "%DIRECTION REGIONALE DE L AGRICULTURE ET DE LA FORET%",
        "%DIRECTION REGIONALE DE L ALIMENTATION AGRICULTURE ET FORET%",
        "%DREAL%", "%MINISTERE%", "UNITE DE SOUTIEN D'INFRASTRUCTURE DE LA DEF%",
    ]),
    (5, "Prive", ["%M%"]),
    (6, "Autre public", [
        "%OEUVRE GENERALE DU CANAL%", "%EDF%", "%ASS SYNDICALE DU CANAL%", "%COOP VINICOLE%",
        "%SYNDICAT DES VIDANGES%", "%SNCF%", "%REGION PROVENCE-ALPES-COTE%",
    ]),
]
OWNER_STATUS_DEFAULT = (7, "Prive")


def default_status_rules() -> list[tuple[int, str, str]]:
    """The built-in owner-status rules as a flat (priority, pattern, label) table."""
    return [(num, pat, label) for num, label, pats in OWNER_STATUS_RULES for pat in pats]


def _like_literal(pattern: str) -> str:
    # only '%' is a wildcard in rule tables: escape LIKE's other special characters
    return pattern.replace("\\", "\\\\").replace("_", "\\_")


def rule_match(name: Column, pattern: str) -> Column:
    return name.like(_like_literal(pattern))


def classify(name: Column, rules: Sequence[tuple[int, str, str]], default: str | None) -> Column:
    """Label of the matching rule with the smallest priority (ties: table order); ``default`` otherwise or for null."""
    ordered = sorted(enumerate(rules), key=lambda t: (t[1][0], t[0]))
    expr = None
    for _, (_, pattern, label) in ordered:
        cond = rule_match(name, pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default))


def owner_status(name: Column, rules: Sequence[tuple[int, str, str]] | None = None,
                 default: str = OWNER_STATUS_DEFAULT[1]) -> Column:
    """Legal status label of an owner name (built-in rules unless a rule table is given)."""
    return classify(name, default_status_rules() if rules is None else rules, default)


def owner_status_rule(name: Column) -> Column:
    """Number (1..7) of the built-in rule deciding an owner name; 7 is the fallback (null names included)."""
    expr = None
    for num, _, pats in OWNER_STATUS_RULES:
        cond = None
        for p in pats:
            c = rule_match(name, p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(num)) if expr is None else expr.when(cond, F.lit(num))
    return expr.otherwise(F.lit(OWNER_STATUS_DEFAULT[0]))


def owner_status_labels() -> dict[int, str]:
    out = {num: label for num, label, _ in OWNER_STATUS_RULES}
    out[OWNER_STATUS_DEFAULT[0]] = OWNER_STATUS_DEFAULT[1]
    return out


# Road manager names and their status; any other name, and a missing name, is a commune road ('commune').
DEPARTMENT_MANAGERS = [
    "Alpes-de-Haute-Provence", "Alpes-de-Haute-Provence/Alpes-Maritimes", "Alpes-de-Haute-Provence/Hautes-Alpes",
    "Alpes-de-Haute-Provence/Var", "Alpes-Maritimes", "Alpes-Maritimes/Var", "Bouches-du-Rhône",
    "Conseil Départemental des AHP", "Drôme", "Drôme/Alpes-de-Haute-Provence", "Hautes-Alpes",
    "Hautes-Alpes/Alpes-de-Haute-Provence", "Var/Alpes-de-Haute-Provence", "Vaucluse", "Var",
]
MANAGER_STATUS = [
    (DEPARTMENT_MANAGERS, "departement"),
    (["DIR Méditerranée"], "DIR Méditerranée"),
    (["Métropole Nice Côte d'Azur"], "Intercommunal"),
    (["Priv", "ESCOTA"], "privé"),
    (["NR"], None),
]
MANAGER_STATUS_DEFAULT = "commune"


def default_manager_rules() -> list[tuple[int, str, str | None]]:
    """The built-in manager names as a flat (priority, pattern, label) table."""
    return [(1, name, label) for names, label in MANAGER_STATUS for name in names]


def road_manager_status(name: Column) -> Column:
    expr = None
    for names, label in MANAGER_STATUS:
        cond = name.isin(names)
        value = F.lit(label).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(MANAGER_STATUS_DEFAULT))


# Clearing depth (m) along a road by administrative class; every other class, and none, gets 5 m.
ROAD_DEPTH_BY_CLASS = [
    (["Autoroute/Route nommée"], 20),
    (["Départementale", "Départementale/Route nommée", "Nationale", "Nationale/Route nommée"], 10),
]
ROAD_DEPTH_DEFAULT = 5


def road_depth(classement: Column) -> Column:
    expr = None
    for names, depth in ROAD_DEPTH_BY_CLASS:
        cond = classement.isin(names)
        expr = F.when(cond, F.lit(depth)) if expr is None else expr.when(cond, F.lit(depth))
    return expr.otherwise(F.lit(ROAD_DEPTH_DEFAULT)).cast("int")


def floor_at_one(v: Column) -> Column:
    """Lane count / carriageway width default: null or below 1 becomes 1."""
    return F.when(v.isNull() | (v < 1), F.lit(1)).otherwise(v).cast("int")


def road_width(width_m: Column) -> Column:
    """Carriageway width as an integer: rounded half to even (2.5 -> 2, 5.5 -> 6), then floored at 1."""
    return floor_at_one(F.bround(width_m, 0).cast("int"))


def road_radius(deb_m: Column, width: Column, lanes: Column) -> Column:
    return (deb_m + width * lanes).cast("int")


# Road access values that may carry an obligation. As written, a toll road qualifies only under the misspelt
# value 'A préage' and only inside a zone; the intended reading accepts both spellings, always inside a zone.
ACCESS_OPEN = "Libre"
ACCESS_TOLL_AS_WRITTEN = "A préage"
ACCESS_INTENDED = ["Libre", "A péage", "A préage"]


def road_open_as_written(access: Column, in_zone: Column) -> Column:
    return F.coalesce((access == ACCESS_OPEN) | ((access == ACCESS_TOLL_AS_WRITTEN) & in_zone), F.lit(False))


def road_open_intended(access: Column, in_zone: Column) -> Column:
    return F.coalesce(access.isin(ACCESS_INTENDED) & in_zone, F.lit(False))


# Power lines: manager ids and clearing depths (m). Distribution lines (low and medium voltage) belong to manager 17
# with 2 m; high-voltage lines to manager 16 with 40 m at exactly '400 kV' and 20 m otherwise.
DISTRIBUTION_MANAGER, DISTRIBUTION_DEPTH = 17, 2
TRANSMISSION_MANAGER = 16
TRANSMISSION_DEPTH_400KV, TRANSMISSION_DEPTH = 40, 20


def transmission_depth(voltage: Column) -> Column:
    return F.when(voltage == "400 kV", F.lit(TRANSMISSION_DEPTH_400KV)).otherwise(F.lit(TRANSMISSION_DEPTH))


# Railways: gauge -> manager id and track width (m, stored as an integer, so 1.435 becomes 1).
RAIL_GAUGE = [("Etroite", 18, 1.0), ("Normale", 15, 1.435)]
RAIL_EXTRA_DEPTH = 7


def rail_manager(gauge: Column) -> Column:
    expr = None
    for name, manager, _ in RAIL_GAUGE:
        expr = F.when(gauge == name, F.lit(manager)) if expr is None else expr.when(gauge == name, F.lit(manager))
    return expr.cast("int")


def rail_width(gauge: Column) -> Column:
    expr = None
    for name, _, width in RAIL_GAUGE:
        v = F.round(F.lit(width), 0)
        expr = F.when(gauge == name, v) if expr is None else expr.when(gauge == name, v)
    return expr.cast("int")


# Network manager label by manager id: 16 -> RTE, 17 -> Enedis, anything else (railways) -> SNCF.
NETWORK_MANAGER_LABELS = [(16, "RTE"), (17, "Enedis")]
NETWORK_MANAGER_DEFAULT = "SNCF"


def network_manager_label(id_gest: Column) -> Column:
    expr = None
    for gid, label in NETWORK_MANAGER_LABELS:
        expr = F.when(id_gest == gid, F.lit(label)) if expr is None else expr.when(id_gest == gid, F.lit(label))
    return expr.otherwise(F.lit(NETWORK_MANAGER_DEFAULT))


# Planning situation of an obligation piece relative to the urban zones.
SITUATION_INSIDE = "dans la zone U"
SITUATION_OUTSIDE = "en dehors de la zone U"
SITUATION_ACROSS = "chevauchant une zone U"
