from pyspark.sql import functions as F

from clearance.functions import rules

# Owner names made up for the test, one per rule and dead branch, with the label each must get.
NAMES = [
    ("COMMUNE DE SISTERON", "Communal"), ("MAIRIE DE GAP", "Communal"),
    ("COMMUNAUTE HOSPITALIERE MISSIONNAIRE", "EPCI"), ("METROPOLE AIX", "EPCI"), ("COM COM DU VAR", "EPCI"),
    ("CC DU PAYS", "EPCI"), ("DEPARTEMENT 04", "Departemental"), ("CONSEIL GENERAL", "Departemental"),
    ("ETAT", "Etat"), ("DREAL PACA", "Etat"), ("OFFICE NATIONAL DES FORETS", "Etat"),
    ("UNITE DE SOUTIEN D'INFRASTRUCTURE DE LA DEFENSE", "Etat"), ("M. DUPONT", "Prive"), ("MME DURAND", "Prive"),
    ("SNCF RESEAU", "Autre public"), ("EDF", "Autre public"), ("STE EAU DE MARSEILLE", "Prive"),
    ("RTM", "Prive"), ("SCE DEPARTEMENTAL INCENDIE ET SECOURS", "Departemental"), ("COOP VINICOLE", "Autre public"),
    ("DELACOMMUNE", "Communal"), ("REGION PROVENCE-ALPES-COTE D AZUR", "Autre public"), ("SCI LES PINS", "Prive"),
    ("SYNDICAT DES VIDANGES", "Autre public"), ("SOCIETE AMENAGEMENT FONCIER", "Prive"), (None, "Prive"),
    ("commune de gap", "Prive"), (" XUNITE DE SOUTIEN D'INFRASTRUCTURE DE LA DEF", "Prive"),
    ("SCI_LES_PINS", "Prive"),
]


def test_owner_status_order_and_dead_rules(spark):
    df = spark.createDataFrame(NAMES, "name string, want string")
    got = df.select("want", rules.owner_status(F.col("name")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_custom_rules_priority_and_ties(spark):
    df = spark.createDataFrame([("ALPHA BETA",), ("BETA",), (None,), ("GAMMA",)], "name string")
    table = [(2, "%BETA%", "b"), (1, "%ALPHA%", "a"), (2, "%A%", "tie-later")]
    got = df.select(rules.owner_status(F.col("name"), table, "none").alias("s")).collect()
    assert [r.s for r in got] == ["a", "b", "none", "tie-later"]
    # a rule with a larger priority than all others never changes a decided name
    more = table + [(9, "%", "catch-all")]
    got2 = df.select(rules.owner_status(F.col("name"), more, "none").alias("s")).collect()
    assert [r.s for r in got2] == ["a", "b", "none", "tie-later"]


def test_road_rules(spark):
    rows = [("Autoroute/Route nommée", None, None), ("Nationale/Route nommée", 0, 2.5), ("Voie communale", 3, 5.5),
            (None, 2, 0.4), ("départementale", 1, 7.0)]
    df = spark.createDataFrame(rows, "cls string, lanes int, width double")
    got = df.select(
        rules.road_depth(F.col("cls")).alias("d"), rules.floor_at_one(F.col("lanes")).alias("l"),
        rules.road_width(F.col("width")).alias("w"),
    ).collect()
    assert [(r.d, r.l, r.w) for r in got] == [(20, 1, 1), (10, 1, 2), (5, 3, 6), (5, 2, 1), (5, 1, 7)]


def test_manager_status(spark):
    rows = ["Var", "Var ", "vaucluse", "DIR Méditerranée", "Métropole Nice Côte d'Azur", "Priv", "ESCOTA", "NR",
            None, "SISTERON"]
    df = spark.createDataFrame([(r,) for r in rows], "n string")
    got = [r.s for r in df.select(rules.road_manager_status(F.col("n")).alias("s")).collect()]
    assert got == ["departement", "commune", "commune", "DIR Méditerranée", "Intercommunal", "privé", "privé", None,
                   "commune", "commune"]


def test_rail_and_power_rules(spark):
    df = spark.createDataFrame([("Normale",), ("Etroite",), ("Sans objet",), (None,)], "g string")
    got = df.select(rules.rail_width(F.col("g")).alias("w"), rules.rail_manager(F.col("g")).alias("m")).collect()
    assert [(r.w, r.m) for r in got] == [(1, 15), (1, 18), (None, None), (None, None)]
    v = spark.createDataFrame([("400 kV",), ("400 KV",), (None,), ("225 kV",)], "v string")
    assert [r.d for r in v.select(rules.transmission_depth(F.col("v")).alias("d")).collect()] == [40, 20, 20, 20]


def test_custom_rules_literal_underscore_priority_and_ties(spark):
    from clearance.functions.rules import classify

    # owner names made up for the test
    names = ["A_B", "AXB", "CZ", "C", "Q", "back\\slash", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    table = [(1, "%A_B%", "under"), (1, "%C%", "c"), (0, "%Z%", "z"), (2, "%Q%", "first"), (2, "%Q%", "second"),
             (3, "%k\\s%", "slash")]
    got = dict(df.select("name", classify(F.col("name"), table, "none").alias("s")).collect())
    assert got == {"A_B": "under", "AXB": "none", "CZ": "z", "C": "c", "Q": "first", "back\\slash": "slash",
                   None: "none"}
