"""Register the audit's staged and intermediate relations as temporary views.

Lets analysts query one run's relations by name with ``spark.sql``; the views
are lazy, so nothing is computed until a query reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, fees as fee_ops
from parcel_audit.plans import reconciliation as recon_plan


def audit_relations(st: recon_plan.Staged, cfg: AuditConfig) -> dict[str, DataFrame]:
    """The nine staged and intermediate relations of one run, by name."""
    expected = recon_plan.expected_packages(st)
    ruled = fee_ops.authorize_fees(st.fees, st.lookups.tariff, st.scans)
    return {
        "stage_scans": st.scans,
        "stage_edi_invoices": st.edi,
        "stage_portal_invoices": st.portal,
        "unify_invoice_lines": st.lines,
        "stage_fee_lines": st.fees,
        "package_physical_truth": expected.select(recon_plan.PHYSICAL_TRUTH_COLUMNS),
        "contract_expectations": expected,
        "rollup_fees": fee_ops.rollup_fees(ruled),
        "billed_charges": billing.package_billing(st.lines, st.fees, st.lookups.tariff, st.scans),
    }


def register_views(st: recon_plan.Staged, cfg: AuditConfig, prefix: str = "") -> list[str]:
    """Create or replace one temporary view per relation; returns the view names."""
    names = []
    for name, df in audit_relations(st, cfg).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
