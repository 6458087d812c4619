"""Owner accounts: deterministic name lookup, legal status, holdings and name conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.functions import rules
from clearance.sources.layers import Layers, commune_code


def owner_lookup_from(parcels: DataFrame) -> DataFrame:
    """One owner name per account: that of the smallest ``geo_parcelle``, then the smallest non-null name.

    A plain grouped ``min`` over a struct, so partial aggregation collapses the one account that owns a large share
    of all parcels before the shuffle.
    """
    order = F.struct(
        F.col("geo_parcelle"), F.col("proprietaire").isNull().alias("_nul"), F.col("proprietaire").alias("_p")
    )
    return (
        parcels.where(F.col("comptecommunal").isNotNull())
        .groupBy("comptecommunal")
        .agg(F.min(order).alias("_o"))
        .select("comptecommunal", F.col("_o._p").alias("proprietaire"))
    )


def owner_lookup(spark: SparkSession, root: str) -> DataFrame:
    return owner_lookup_from(Layers(spark, root).parcelle_info.select("comptecommunal", "geo_parcelle", "proprietaire"))


def owner_status(spark: SparkSession, root: str) -> DataFrame:
    """Legal status of every distinct owner name (null included) by the built-in ordered rules."""
    names = Layers(spark, root).parcelle_info.select("proprietaire").distinct()
    return names.select("proprietaire", rules.owner_status(F.col("proprietaire")).alias("obl_statut"))


def owner_status_custom_rules(
    spark: SparkSession, root: str, rule_table: Sequence[tuple[int, str, str]] | None = None,
    default: str = rules.OWNER_STATUS_DEFAULT[1],
) -> DataFrame:
    """Owner status from a user rule table of (priority, pattern, label); the built-in rules when none is given."""
    table = rules.default_status_rules() if rule_table is None else list(rule_table)
    names = Layers(spark, root).parcelle_info.select("proprietaire").distinct()
    return names.select("proprietaire", rules.owner_status(F.col("proprietaire"), table, default).alias("obl_statut"))


def owner_status_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct names (and parcel rows) each status rule decides first."""
    per_name = Layers(spark, root).parcelle_info.groupBy("proprietaire").agg(F.count(F.lit(1)).alias("_rows"))
    ruled = per_name.withColumn("rule", rules.owner_status_rule(F.col("proprietaire")).cast("int"))
    labels = F.create_map(*[x for k, v in rules.owner_status_labels().items() for x in (F.lit(k), F.lit(v))])
    return ruled.groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_names"), F.sum("_rows").cast("long").alias("n_parcels")
    ).select("rule", labels[F.col("rule")].alias("label"), "n_names", "n_parcels")


def account_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose parcels carry more than one distinct owner-name text, with the name the lookup keeps."""
    p = Layers(spark, root).parcelle_info.select("comptecommunal", "geo_parcelle", "proprietaire")
    p = p.where(F.col("comptecommunal").isNotNull())
    names = (
        p.where(F.col("proprietaire").isNotNull())
        .select("comptecommunal", "proprietaire").distinct()
        .groupBy("comptecommunal")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("proprietaire")).alias("names"))
        .where(F.col("n_names") > 1)
    )
    parcels = p.groupBy("comptecommunal").agg(F.countDistinct("geo_parcelle").alias("n_parcels"))
    chosen = owner_lookup_from(p).withColumnRenamed("proprietaire", "chosen")
    return names.join(parcels, "comptecommunal").join(chosen, "comptecommunal").select(
        "comptecommunal", "n_names", "names", "n_parcels", "chosen"
    )


def owner_parcel_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per account: distinct parcels, their total area, communes and departments (exact repeats once)."""
    p = Layers(spark, root).parcelle_info.where(F.col("comptecommunal").isNotNull())
    # one area per (account, parcel id): copies of a parcel with different geometry are an open case, take the max
    per_parcel = p.groupBy("comptecommunal", "geo_parcelle").agg(F.max(G.area("geom")).alias("_a"))
    areas = per_parcel.groupBy("comptecommunal").agg(
        F.count(F.lit(1)).alias("n_parcels"), F.coalesce(F.sum("_a"), F.lit(0.0)).alias("area_m2")
    )
    places = p.select("comptecommunal", commune_code().alias("_insee")).groupBy("comptecommunal").agg(
        F.countDistinct("_insee").alias("n_communes"),
        F.countDistinct(F.substring("_insee", 1, 2)).alias("n_departments"),
    )
    return areas.join(places, "comptecommunal").select(
        "comptecommunal", "n_parcels", "area_m2", "n_communes", "n_departments"
    )


def approx_distinct_owners_by_commune(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per commune.

    The count is exact everywhere: pairs of commune and account are reduced on the map side first, so an account with
    very many parcels costs no more than others.
    """
    p = Layers(spark, root).parcelle_info.select(commune_code().alias("insee"), "comptecommunal")
    return p.groupBy("insee").agg(F.countDistinct("comptecommunal").alias("approx_accounts"))


def duplicate_parcels_report(spark: SparkSession, root: str) -> DataFrame:
    """Parcel ids occurring in several rows, and whether the copies differ anywhere (geometry bytes included).

    Counting ids first keeps the shuffle of whole rows to the (few) duplicated ids.
    """
    p = Layers(spark, root).parcelle_info
    dup_ids = p.groupBy("geo_parcelle").count().where(F.col("count") > 1).select("geo_parcelle")
    dups = p.join(dup_ids, "geo_parcelle", "left_semi")
    return dups.groupBy("geo_parcelle").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in p.columns])).alias("n_distinct"),
    ).select("geo_parcelle", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))


def owner_contiguous_blocks(spark: SparkSession, root: str, cell: float = 250.0) -> DataFrame:
    """Each account's parcels grouped into blocks of parcels touching directly or through a chain.

    Edges come from a grid spatial join keyed on the account as well, so the account holding a large share of all
    parcels is still spread over many grid cells; components then use the iterative star contraction.
    """
    from clearance.operators.components import connected_components
    from clearance.operators.spatial import spatial_join

    sep = "\u0001"
    p = Layers(spark, root).parcelle_info.where(F.col("comptecommunal").isNotNull() & F.col("geom").isNotNull())
    p = p.select("comptecommunal", "geo_parcelle", "geom").distinct()
    node = F.concat(F.col("comptecommunal"), F.lit(sep), F.col("geo_parcelle"))
    left = p.select(node.alias("src"), "comptecommunal", "geom")
    right = p.select(node.alias("dst"), F.col("comptecommunal").alias("o_acct"), F.col("geom").alias("o_geom"))
    edges = spatial_join(left, right, cell=cell, left_geom="geom", right_geom="o_geom",
                         on=[("comptecommunal", "o_acct")])
    edges = edges.where(F.col("src") < F.col("dst")).select("src", "dst").distinct()
    nodes = p.select(node.alias("node")).distinct()
    labels = connected_components(nodes, edges, out="_root")
    sizes = labels.groupBy("_root").agg(F.count(F.lit(1)).alias("block_size"))
    out = labels.join(sizes, "_root")
    parts = F.split(F.col("node"), sep, 2)
    return out.select(
        parts[0].alias("comptecommunal"), parts[1].alias("geo_parcelle"),
        F.split(F.col("_root"), sep, 2)[1].alias("block_id"), "block_size",
    )


# Reference SQL (DuckDB, tables as views under their layer names) for the exact owner queries.
OWNER_LOOKUP_SQL = """
select comptecommunal, proprietaire from (
  select comptecommunal, proprietaire,
         row_number() over (partition by comptecommunal order by geo_parcelle, proprietaire nulls last) as rn
  from parcelle_info where comptecommunal is not null
) t where rn = 1
"""

OWNER_STATUS_CASE_SQL = """
case
  when {c} like '%COMMUNE%' or {c} like '%MAIRIE%' then 'Communal'
  when {c} like '%COMMUNAUTE%' or {c} like '%COM COM%' or {c} like '%CC %' or {c} like '%COMMUN URBAIN%'
       or {c} like '%METROPOLE%' or {c} like '%AGGLOMERATION%' or {c} like '%SAN OUEST PROVENCE%' then 'EPCI'
  when {c} like '%DEPARTEMENT%' or {c} like '%CONSEIL GENERAL%' then 'Departemental'
  when {c} like '%ETAT%' or {c} like '%OFFICE NATIONAL DES FORETS%' or {c} like '%DOUANES%'
       or {c} like '%DIRECTION REGIONALE DE L''ENVIRONNEMENT DE L''AMENAGEMENT%'
       or {c} like '%DIRECTION REGIONALE DE L AGRICULTURE ET DE LA FORET%'
       or {c} like '%DIRECTION REGIONALE DE L ALIMENTATION AGRICULTURE ET FORET%'
       or {c} like '%DREAL%' or {c} like '%MINISTERE%' or {c} like 'UNITE DE SOUTIEN D''INFRASTRUCTURE DE LA DEF%'
       then 'Etat'
  when {c} like '%M%' then 'Prive'
  when {c} like '%OEUVRE GENERALE DU CANAL%' or {c} like '%EDF%' or {c} like '%ASS SYNDICALE DU CANAL%'
       or {c} like '%COOP VINICOLE%' or {c} like '%SYNDICAT DES VIDANGES%' or {c} like '%SNCF%'
       or {c} like '%REGION PROVENCE-ALPES-COTE%' then 'Autre public'
  else 'Prive'
end
"""

OWNER_STATUS_SQL = (
    "select proprietaire, " + OWNER_STATUS_CASE_SQL.format(c="proprietaire")
    + " as obl_statut from (select distinct proprietaire from parcelle_info) t"
)

OWNER_STATUS_RULE_HITS_SQL = """
with n as (
  select proprietaire, count(*) as k,
    case
      when proprietaire like '%COMMUNE%' or proprietaire like '%MAIRIE%' then 1
      when proprietaire like '%COMMUNAUTE%' or proprietaire like '%COM COM%' or proprietaire like '%CC %'
           or proprietaire like '%COMMUN URBAIN%' or proprietaire like '%METROPOLE%'
           or proprietaire like '%AGGLOMERATION%' or proprietaire like '%SAN OUEST PROVENCE%' then 2
      when proprietaire like '%DEPARTEMENT%' or proprietaire like '%CONSEIL GENERAL%' then 3
      when proprietaire like '%ETAT%' or proprietaire like '%OFFICE NATIONAL DES FORETS%'
           or proprietaire like '%DOUANES%'
           or proprietaire like '%DIRECTION REGIONALE DE L''ENVIRONNEMENT DE L''AMENAGEMENT%'
           or proprietaire like '%DIRECTION REGIONALE DE L AGRICULTURE ET DE LA FORET%'
           or proprietaire like '%DIRECTION REGIONALE DE L ALIMENTATION AGRICULTURE ET FORET%'
           or proprietaire like '%DREAL%' or proprietaire like '%MINISTERE%'
           or proprietaire like 'UNITE DE SOUTIEN D''INFRASTRUCTURE DE LA DEF%' then 4
      when proprietaire like '%M%' then 5
      when proprietaire like '%OEUVRE GENERALE DU CANAL%' or proprietaire like '%EDF%'
           or proprietaire like '%ASS SYNDICALE DU CANAL%' or proprietaire like '%COOP VINICOLE%'
           or proprietaire like '%SYNDICAT DES VIDANGES%' or proprietaire like '%SNCF%'
           or proprietaire like '%REGION PROVENCE-ALPES-COTE%' then 6
      else 7
    end as rule
  from parcelle_info group by proprietaire
)
select cast(rule as integer) as rule,
  case rule when 1 then 'Communal' when 2 then 'EPCI' when 3 then 'Departemental' when 4 then 'Etat'
            when 5 then 'Prive' when 6 then 'Autre public' else 'Prive' end as label,
  count(*) as n_names, sum(k) as n_parcels
from n group by rule
"""

ACCOUNT_NAME_CONFLICTS_SQL = """
with names as (
  select comptecommunal, count(distinct proprietaire) as n_names, list_sort(list(distinct proprietaire)) as names
  from parcelle_info where comptecommunal is not null and proprietaire is not null group by comptecommunal
  having count(distinct proprietaire) > 1
), parcels as (
  select comptecommunal, count(distinct geo_parcelle) as n_parcels from parcelle_info
  where comptecommunal is not null group by comptecommunal
), chosen as (
""" + OWNER_LOOKUP_SQL + """
)
select n.comptecommunal, n.n_names, n.names, p.n_parcels, c.proprietaire as chosen
from names n join parcels p using (comptecommunal) join chosen c using (comptecommunal)
"""

DUPLICATE_PARCELS_REPORT_SQL = """
select geo_parcelle, sum(k) as n_rows, count(*) as n_distinct, count(*) > 1 as conflicting
from (select geo_parcelle, comptecommunal, proprietaire, adresse, codecommune, geom, count(*) as k
      from parcelle_info group by all) t
group by geo_parcelle having sum(k) > 1
"""
