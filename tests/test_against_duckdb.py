"""Every query with a SQL statement of its result matches DuckDB on the landed test tables."""

import pytest

from duck_helpers import assert_same, duck, sf_folder
from tillroll.operators import (
    assortment,
    audits,
    baskets,
    consolidation,
    customers,
    demographics,
    enrich,
    loyalty,
    monthly,
    quartiles,
    records,
    recovery,
    reports,
    restatement,
    stores,
    summaries,
)
from tillroll.plans import etl, exports, incremental, jobs, quality

CASES = {
    "load_sales": (jobs.load_sales, records.LOAD_SALES_SQL),
    "filter_record_length": (jobs.filter_record_length, records.FILTER_RECORD_LENGTH_SQL),
    "rejected_lines": (jobs.rejected_lines, records.REJECTED_LINES_SQL),
    "bad_field_lines": (jobs.bad_field_lines, records.BAD_FIELD_LINES_SQL),
    "load_customers": (jobs.load_customers, customers.LOAD_CUSTOMERS_SQL),
    "customer_rejects": (jobs.customer_rejects, customers.CUSTOMER_REJECTS_SQL),
    "customer_key_audit": (jobs.customer_key_audit, customers.CUSTOMER_KEY_AUDIT_SQL),
    "enrich_sales": (jobs.enrich_sales, enrich.ENRICH_SALES_SQL),
    "orphan_sales": (jobs.orphan_sales, enrich.ORPHAN_SALES_SQL),
    "orphan_count": (jobs.orphan_count, enrich.ORPHAN_COUNT_SQL),
    "orphan_reasons": (jobs.orphan_reasons, enrich.ORPHAN_REASONS_SQL),
    "customer_summary": (jobs.customer_summary, summaries.CUSTOMER_SUMMARY_SQL),
    "product_balance": (jobs.product_balance, summaries.PRODUCT_BALANCE_SQL),
    "monthly_totals": (jobs.monthly_totals, monthly.MONTHLY_TOTALS_SQL),
    "monthly_change": (jobs.monthly_change, monthly.MONTHLY_CHANGE_SQL),
    "monthly_alerts": (jobs.monthly_alerts, monthly.MONTHLY_ALERTS_SQL),
    "iqr_fence": (jobs.iqr_fence, quartiles.IQR_FENCE_SQL),
    "iqr_outliers": (jobs.iqr_outliers, quartiles.IQR_OUTLIERS_SQL),
    "outlier_sales_detail": (jobs.outlier_sales_detail, quartiles.OUTLIER_SALES_DETAIL_SQL),
    "file_load_audit": (jobs.file_load_audit, audits.FILE_LOAD_AUDIT_SQL),
    "redelivered_files": (jobs.redelivered_files, audits.REDELIVERED_FILES_SQL),
    "duplicate_sale_ids": (jobs.duplicate_sale_ids, audits.DUPLICATE_SALE_IDS_SQL),
    "input_gate": (jobs.input_gate, audits.INPUT_GATE_SQL),
    "load_audit": (jobs.load_audit, reports.LOAD_AUDIT_SQL),
    "sales_reconciliation": (jobs.sales_reconciliation, reports.SALES_RECONCILIATION_SQL),
    "sales_quality_checks": (jobs.sales_quality_checks, quality.SALES_QUALITY_CHECKS_SQL),
    "sales_etl": (jobs.sales_etl, etl.SALES_ETL_SQL),
    "sales_detail_export": (jobs.sales_detail_export, exports.SALES_DETAIL_EXPORT_SQL),
    "incremental_sales_etl": (jobs.incremental_sales_etl, incremental.INCREMENTAL_SALES_ETL_SQL),
    "store_daily_revenue": (jobs.store_daily_revenue, stores.STORE_DAILY_REVENUE_SQL),
    "late_postings": (jobs.late_postings, stores.LATE_POSTINGS_SQL),
    "customer_age_bands": (jobs.customer_age_bands, demographics.CUSTOMER_AGE_BANDS_SQL),
    "redelivered_sales_excess": (jobs.redelivered_sales_excess, audits.REDELIVERED_SALES_EXCESS_SQL),
    "consolidated_sales": (jobs.consolidated_sales, consolidation.CONSOLIDATED_SALES_SQL),
    "month_close_restatement": (jobs.month_close_restatement, restatement.MONTH_CLOSE_RESTATEMENT_SQL),
    "customer_master": (jobs.customer_master, customers.CUSTOMER_MASTER_SQL),
    "customer_rfm": (jobs.customer_rfm, loyalty.CUSTOMER_RFM_SQL),
    "customer_retention": (jobs.customer_retention, loyalty.CUSTOMER_RETENTION_SQL),
    "product_affinity": (jobs.product_affinity, baskets.PRODUCT_AFFINITY_SQL),
    "product_abc": (jobs.product_abc, assortment.PRODUCT_ABC_SQL),
    "recovered_sales": (jobs.recovered_sales, recovery.RECOVERED_SALES_SQL),
    "daily_product_balance": (jobs.daily_product_balance, exports.DAILY_PRODUCT_BALANCE_SQL),
    "sink_csv": (jobs.sink_csv, exports.SALES_DETAIL_EXPORT_SQL),
    "sink_parquet": (jobs.sink_parquet, exports.SALES_DETAIL_EXPORT_SQL),
    "sink_reports": (jobs.sink_reports, summaries.PRODUCT_BALANCE_SQL),
    "sink_partitioned": (jobs.sink_partitioned, exports.SALES_DETAIL_EXPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, name, folder):
    path = sf_folder(folder)
    run, sql = CASES[name]
    assert_same(run(spark, path), duck(path), sql)
