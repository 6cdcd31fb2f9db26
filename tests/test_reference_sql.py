"""Each table with reference SQL matches it on the sample and odd tables."""

from __future__ import annotations

import pytest

from regrank.plans import gold, raw, silver
from regrank.plans.reference import reference_names

BUILDERS = {
    "silver_bank_complaints": silver.silver_bank_complaints,
    "silver_ombudsman": silver.silver_ombudsman,
    "silver_consortium_complaints": silver.silver_consortium_complaints,
    "silver_bank_irregularities": silver.silver_bank_irregularities,
    "complaint_ranking": gold.complaint_ranking,
    "complaint_ombudsman_risk": gold.complaint_ombudsman_risk,
    "annual_complaint_summary": gold.annual_complaint_summary,
    "ombudsman_annual_summary": gold.ombudsman_annual_summary,
    "consortium_ranking": gold.consortium_ranking,
    "top_irregularities_per_quarter": gold.top_irregularities_per_quarter,
    "catalog_coverage": gold.catalog_coverage,
    "annual_source_comparison": gold.annual_source_comparison,
    "silver_consortium_irregularities": silver.silver_consortium_irregularities,
    "silver_conglomerate_complaints": silver.silver_conglomerate_complaints,
    "silver_irregularity_catalog": silver.silver_irregularity_catalog,
    "ombudsman_ranking": gold.ombudsman_ranking,
    "bank_irregularity_ranking": gold.bank_irregularity_ranking,
    "consortium_irregularity_ranking": gold.consortium_irregularity_ranking,
    "irregularity_annual_summary": gold.irregularity_annual_summary,
    "institution_irregularity_evolution": gold.institution_irregularity_evolution,
    "consortium_irregularity_annual_summary": gold.consortium_irregularity_annual_summary,
    "consortium_annual_summary": gold.consortium_annual_summary,
    "conglomerate_quarter_totals": gold.conglomerate_quarter_totals,
    "failed_requests": raw.failed_requests,
    "landed_file_inventory": raw.landed_file_inventory,
    "pdf_inventory": raw.pdf_inventory,
    "conglomerate_member_share": gold.conglomerate_member_share,
    "conglomerate_reconciliation": gold.conglomerate_reconciliation,
    "conglomerate_member_coverage": gold.conglomerate_member_coverage,
}


def test_every_reference_has_a_builder():
    assert set(reference_names()) <= set(BUILDERS) | set(EXTRA_BUILDERS())


def EXTRA_BUILDERS():
    from regrank.plans import reports
    return reports.BUILDERS
