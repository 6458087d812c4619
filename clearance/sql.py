"""Reference SQL for DuckDB, by query name, for the queries whose result plain SQL states exactly.

Each statement lives beside its query's code; the tests run it over the same Parquet tables registered as views
named after the layers and compare it with the Spark result.
"""

from __future__ import annotations

from clearance.plans import addresses, networks, owners, run_diff


def reference_sql() -> dict[str, str]:
    return {
        "owner_lookup": owners.OWNER_LOOKUP_SQL,
        "owner_status": owners.OWNER_STATUS_SQL,
        "owner_status_custom_rules": owners.OWNER_STATUS_SQL,
        "owner_status_rule_hits": owners.OWNER_STATUS_RULE_HITS_SQL,
        "account_name_conflicts": owners.ACCOUNT_NAME_CONFLICTS_SQL,
        "duplicate_parcels_report": owners.DUPLICATE_PARCELS_REPORT_SQL,
        "address_format": addresses.ADDRESS_FORMAT_SQL,
        "cadastral_id_rewrite": addresses.CADASTRAL_ID_REWRITE_SQL,
        "obligation_addresses": addresses.OBLIGATION_ADDRESSES_SQL,
        "parcel_addresses": addresses.PARCEL_ADDRESSES_SQL,
        "orphan_address_links": addresses.ORPHAN_ADDRESS_LINKS_SQL,
        "address_coverage_by_commune": addresses.ADDRESS_COVERAGE_BY_COMMUNE_SQL,
        "road_clearing_depths": networks.ROAD_CLEARING_DEPTHS_SQL,
        "obligation_run_diff": run_diff.OBLIGATION_RUN_DIFF_SQL,
        "road_changes_since": networks.ROAD_CHANGES_SINCE_SQL,
    }
